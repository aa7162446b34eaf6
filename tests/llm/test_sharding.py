import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tillhouse.llm.sharding import assign_shards, shard_of, write_shards
from tillhouse.session import temporary_settings


def test_shard_assignment_matches_weighted_rendezvous_hashing(spark):
    weights = [1, 0, 2.5, 1]
    hash_cols = [
        xxhash64(lit(0), col("id").cast("string"), lit(shard)) for shard in range(4)
    ]
    for assigned_shard, *hashes in (
        spark.range(200).select(shard_of("id", weights), *hash_cols).collect()
    ):
        scores = [
            -math.log(hashed % 2**64 / 2**64) / w if w else math.inf
            for hashed, w in zip(hashes, weights)
        ]
        assert assigned_shard == scores.index(min(scores))


def test_shard_sizes_follow_weights_and_resharding_moves_few_records(spark):
    layouts = [[1, 1, 2, 4], [1, 1, 2, 4, 2], [1, 0, 2, 4]]
    rows = (
        spark.range(40_000)
        .select(*[shard_of("id", weights) for weights in layouts])
        .collect()
    )
    assert Counter(row[0] for row in rows) == pytest.approx(
        {0: 5000, 1: 5000, 2: 10_000, 3: 20_000}, rel=0.05
    )
    assert Counter(
        after_add for before, after_add, _ in rows if after_add != before
    ) == pytest.approx({4: 8000}, rel=0.05)
    assert {before for before, _, after_remove in rows if after_remove != before} == {1}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 100_000]),
        *[(None, "a"), (None, "b"), (5, "again")] * 20,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*rows, *((n, "") for n in range(20, 300))]),
        "slice",
        "EARLIER",
        "shard",
    )
    actual = (
        assign_shards(docs_df, [1, 1, 1], ties=["text"])
        .orderBy("shard", "slot")
        .collect()
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            assign_shards(docs_df.repartition(5), [1, 1, 1], ties=["text"])
            .orderBy("shard", "slot")
            .collect()
            == actual
        )
    sizes = Counter(row.shard for row in actual)
    assert [(row.shard, row.slot) for row in actual] == [
        (s, slot) for s in range(3) for slot in range(sizes[s])
    ]
    assert len(actual) == len(rows) + 280
    assert {(row.slice, row.EARLIER, row["a.b c"]) for row in actual} == {("mine",) * 3}
    assert len({row.shard for row in actual if row.doc_id is None}) == 1


def test_null_ids_do_not_skew_slot_assignment_to_one_partition(spark, as_if_large):
    docs_df = documents(spark, ((None, f"text {n}") for n in range(3000)))
    rows = (
        assign_shards(docs_df, [1, 1], ties=["text"])
        .select("slot", spark_partition_id())
        .collect()
    )
    assert sorted(slot for slot, _ in rows) == list(range(3000))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 1000


def test_rows_with_same_key_are_written_to_same_shard(spark, tmp_path):
    docs_df = documents(spark, ((n, f"site {n % 7}") for n in range(70)))
    output_path = str(tmp_path / "shards")
    write_shards(assign_shards(docs_df, [1] * 4, key="text"), output_path)
    counts_df = spark.read.parquet(output_path).groupBy("text", "shard").count()
    assert [row["count"] for row in counts_df.collect()] == [10] * 7


def test_accepts_empty_input_and_rejects_invalid_weights(spark):
    assert assign_shards(documents(spark, []), [1]).collect() == []
    for weights in ([], [0], [1, -1], [math.nan]):
        with pytest.raises(ValueError, match="weights"):
            shard_of("doc_id", weights)
