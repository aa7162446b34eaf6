import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.awkward import write_edge_case_extracts
from tests.samples import LARGE_DATA_CONF, get_query_plan, write_extracts
from tillhouse.session import build_session, temporary_settings
from tillhouse.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparison")

TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Force sorts to spill to disk early to simulate large tables.
        "spark.shuffle.spill.numElementsForceSpillThreshold": "5000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session(f"local[*,{TASK_ATTEMPTS}]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_extracts(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.fixture
def sampled_plans(spark, monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame sampled for hot key detection during the test."""
    dataframe_cls = type(spark.range(0))
    plans, original_sample = [], dataframe_cls.sample

    def sample_spy(df: DataFrame, *args, **kwargs) -> DataFrame:
        plans.append(get_query_plan(df))
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(dataframe_cls, "sample", sample_spy)
    return plans
