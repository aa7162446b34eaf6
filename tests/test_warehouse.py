"""Multi-table commits are atomic, and jobs never delete files they did not create."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.samples import values
from tillhouse.incremental.keyed import MergeOnReadTables, KeyedTable
from tillhouse.schemas import INT, Table, build_schema
from tillhouse.session import temporary_settings
from tillhouse.sources.scratch import (
    CHECKPOINT_SETTING,
    materialise,
    create_scratch_folder,
    scratch_scope,
)
from tillhouse.sources.views import create_views
from tillhouse.sources.warehouse import MissingTableError


def test_failed_transaction_leaves_tables_unchanged(spark, warehouse):
    with warehouse.draft() as txn:
        txn.replace("numbers", spark.range(2))
    with pytest.raises(ZeroDivisionError), warehouse.draft() as txn:
        txn.replace("numbers", spark.range(5))
        txn.replace("others", spark.range(5))
        assert (txn.read("numbers").count(), warehouse.read("numbers").count()) == (
            5,
            2,
        )
        raise ZeroDivisionError
    assert values(warehouse.read("numbers"), "id") == [0, 1]
    with pytest.raises(MissingTableError):
        warehouse.read("others")


def test_table_can_be_overwritten_from_itself_and_earlier_versions_stay_readable(
    spark, warehouse
):
    with warehouse.draft() as txn:
        txn.append("numbers", spark.range(2))
    with warehouse.draft() as txn:
        txn.replace("numbers", txn.read("numbers").selectExpr("id + 10 AS id"))
    assert values(warehouse.read("numbers"), "id") == [10, 11]
    assert values(warehouse.snapshot(1).read("numbers"), "id") == [0, 1]


def test_second_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.draft() as slow_txn:
        slow_txn.replace("numbers", spark.range(5))
        with warehouse.draft() as fast_txn:
            fast_txn.replace("numbers", spark.range(1))
    assert values(warehouse.read("numbers"), "id") == [0]


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(ValueError, match="numbers holds"), warehouse.draft() as txn:
        txn.append("numbers", spark.range(1))
        txn.append("numbers", spark.range(1).toDF("other"))


def test_compaction_merges_appends_and_skips_partitioned_tables(spark, warehouse):
    with warehouse.draft() as write_txn:
        for i in range(3):
            write_txn.append("log", spark.range(i, i + 1))
        write_txn.replace_partitions(
            "parts", spark.range(2).selectExpr("id", "id AS part"), "part"
        )
    with warehouse.draft() as compaction_txn:
        compaction_txn.compact()
    assert len(compaction_txn.folders("log")) == 1
    assert values(compaction_txn.read("log"), "id") == [0, 1, 2]
    assert compaction_txn.folders("parts") == write_txn.folders("parts")


def test_unused_folders_exclude_retained_versions_and_uncommitted_writes(
    spark, warehouse
):
    for _ in range(2):
        with warehouse.draft() as txn:
            txn.replace("numbers", spark.range(1))
    with warehouse.draft() as paused_txn:
        paused_txn.replace("numbers", spark.range(1))
        paused_txn.hold_back()
    with warehouse.draft() as active_txn:
        active_txn.replace("numbers", spark.range(1))
        assert warehouse.unused_folders(keep_versions=3) == []
        assert warehouse.unused_folders() == warehouse.snapshot(1).folders("numbers")


def test_catalog_views_expose_full_tables_to_other_sessions(spark, warehouse):
    with warehouse.draft() as txn:
        txn.append("viewed_numbers", spark.range(2))
        txn.append("viewed_numbers", spark.range(1))
        txn.create("viewed_nothing", build_schema(key=INT))
    create_views(txn, "default", txn.table_names)
    session = spark.newSession()
    assert values(session.table("viewed_numbers"), "id") == [0, 0, 1]
    assert (
        session.table("viewed_nothing").dtypes,
        session.table("viewed_nothing").count(),
    ) == ([("key", "int")], 0)


def test_keyed_table_matches_dict_across_merges_and_compaction(spark, warehouse):
    table = KeyedTable(Table("prices", build_schema(key=INT, value=INT)), ("key",))
    rng, expected = Random(0), {}
    for step in range(12):
        changes = {
            key: rng.choice([-1, step, step])
            for key in rng.sample([None, *range(6)], 4)
        }
        changes_df = spark.sql(
            f"VALUES {', '.join(map(str, changes.items()))} AS t(key, value)".replace(
                "None", "NULL"
            )
        )
        with warehouse.draft() as txn:
            table.merge(txn, changes_df, delete=col("value") < 0)
            if step == 4:
                txn.compact()
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        actual = MergeOnReadTables(warehouse.snapshot()).read("prices").collect()
        assert (dict(actual), len(actual)) == (expected, len(expected))
    assert warehouse.snapshot().folders("prices") != warehouse.snapshot(1).folders(
        "prices"
    )


def test_scratch_data_uses_checkpoint_folder_and_is_removed_on_scope_exit(
    spark, tmp_path
):
    session = spark.newSession()
    (tmp_path / "of-someone-else").mkdir()
    checkpoint_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        CHECKPOINT_SETTING: str(tmp_path),
    }
    with temporary_settings(session, checkpoint_conf):
        unscoped_dir = Path(create_scratch_folder(session, "test"))
        with scratch_scope():
            assert all(
                str(tmp_path) in path
                for path in materialise(session.range(3)).inputFiles()
            )
    assert set(tmp_path.iterdir()) == {unscoped_dir, tmp_path / "of-someone-else"}


def test_scratch_folder_requires_checkpoint_folder_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(spark, "test")
