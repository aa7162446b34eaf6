"""Scratch space for intermediate tables, on storage that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import temporary_settings
from tillhouse.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_current_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the cluster's checkpoint folder and return its path.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is no scope.
    """
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark), prefix)
    if (scope := _current_scope.get()) is not None:
        scope.append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block. Required for long-running streams."""
    folders: list[TemporaryFolder] = []
    token = _current_scope.set(folders)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for folder in folders:
            folder.remove()


def materialise(
    df: DataFrame, session: SparkSession | None = None, by: str | None = None
) -> DataFrame:
    """Write `df` to a scratch table and read it back in `session`, which defaults to the DataFrame's own.

    This truncates the lineage in a way that survives executor loss, freezes non-deterministic values,
    and gives the optimiser accurate size statistics. If `by` is given, the table is partitioned by
    that column so that filters on it benefit from partition pruning.
    """
    spark = session or df.sparkSession
    location = f"{create_scratch_folder(spark, 'table')}/rows"
    df.write.parquet(location, partitionBy=by)
    return spark.read.schema(df.schema).parquet(location)


def run_with_cleanup(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job that materialises intermediate tables, keeping only its final result on disk.

    Each step's shuffle files are released once its table is written. Intermediate tables are deleted at the end.
    """
    location = f"{create_scratch_folder(spark, 'table')}/rows"
    with scratch_scope(), temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        result_df = job()
        result_df.write.parquet(location)
    return spark.read.schema(result_df.schema).parquet(location)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
