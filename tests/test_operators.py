"""Operators match their plain Spark equivalents and distribute hot keys across tasks."""

from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from tests.comparison import assert_same_rows
from tests.samples import get_query_plan, values
from tillhouse.operators.bloom import BloomFilter
from tillhouse.operators.components import group_by_shared_keys
from tillhouse.operators.constraints import (
    ConstraintViolation,
    foreign_key_violations,
    enforce,
    key_violations,
)
from tillhouse.operators.copies import (
    deduplicate_by_key,
    flag_duplicates,
    flag_duplicates_single_pass,
)
from tillhouse.operators.joins import join, lookup
from tillhouse.operators.keys import number_rows
from tillhouse.operators.ordered import (
    OrderedGroups,
    group_sum,
    max_before,
    next_row,
    previous_row,
    rows_before,
)
from tillhouse.operators.parallel import run_concurrently
from tillhouse.operators.periods import overlaps
from tillhouse.operators.sizes import estimated_bytes, is_broadcastable, guard_broadcast
from tillhouse.operators.skew import hot_key_test
from tillhouse.operators.slots import sort_by_slot, prune_by_slot

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame where a third of the rows have key 7 and another third have a null key."""
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key",
        "nullif(id * 37 % 11, 0) AS value",
    )


def get_max_partition_size(df: DataFrame) -> int:
    return max(
        count
        for _, count in df.groupBy(spark_partition_id())
        .agg(F.count(F.hash("*")))
        .collect()
    )


@pytest.mark.usefixtures("as_if_large")
def test_only_keys_that_fill_a_partition_are_hot(skewed):
    assert values(
        skewed.filter(hot_key_test(skewed, ["key"])).select("key").distinct(), "key"
    ) == [None, 7]
    assert hot_key_test(skewed, ["id"]) is None


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how, nulls_match):
    lookup_df = spark.range(300).selectExpr(
        "nullif(int(id), 299) AS key", "id AS label"
    )
    actual_df = lookup(skewed, lookup_df, ["key"], how, nulls_match)
    assert "Broadcast" not in get_query_plan(actual_df)
    assert_same_rows(actual_df, join(skewed, lookup_df, ["key"], how, nulls_match))


@pytest.mark.usefixtures("as_if_large")
def test_salted_lookup_reduces_partition_skew(spark, skewed):
    lookup_df = spark.range(500).selectExpr("id AS key", "id AS label")
    assert (
        get_max_partition_size(join(skewed, lookup_df, ["key"], "left"))
        >= ROW_COUNT / 3
    )
    assert (
        get_max_partition_size(lookup(skewed, lookup_df, ["key"], "left"))
        < ROW_COUNT / 4
    )


def test_lookup_broadcasts_only_small_tables(spark):
    small_df = spark.range(10).toDF("key")
    large_df = spark.range(10**7).toDF("key")
    assert "BroadcastHashJoin LeftOuter" in get_query_plan(
        lookup(large_df, small_df, ["key"], "left")
    )
    assert "SortMergeJoin LeftOuter" in get_query_plan(
        lookup(small_df, large_df, ["key"], "left")
    )
    assert "Broadcast" not in get_query_plan(
        lookup(large_df, large_df, ["key"], "left")
    )


def test_highly_compressed_duplicates_are_not_broadcast(spark, tmp_path):
    spark.range(6_000_000, numPartitions=2).selectExpr("7L AS key").write.parquet(
        str(tmp_path / "copies")
    )
    duplicates_df = spark.read.parquet(str(tmp_path / "copies"))
    large_df = spark.range(10**7).toDF("key")
    assert estimated_bytes(duplicates_df) < 100_000 and not is_broadcastable(
        duplicates_df
    )
    assert hot_key_test(duplicates_df, ["key"]) is not None
    assert "Broadcast" not in get_query_plan(
        lookup(large_df, duplicates_df, ["key"], "semi")
    ) + get_query_plan(lookup(duplicates_df, large_df, ["key"]))


@pytest.mark.parametrize(
    "value",
    ["repeat('ab', 10000)", "array_repeat(7L, 2500)", "array(repeat('ab', 10000))"],
)
def test_highly_compressed_wide_rows_are_not_broadcast(spark, tmp_path, value):
    spark.range(3000, numPartitions=2).selectExpr(
        "id AS key", f"{value} AS value"
    ).write.parquet(f"{tmp_path}/long")
    wide_df = spark.read.parquet(f"{tmp_path}/long")
    large_df = spark.range(10**7).toDF("key")
    assert estimated_bytes(wide_df) < 1_000_000 and not is_broadcastable(wide_df)
    assert is_broadcastable(wide_df.select("key"))
    assert "Broadcast" in get_query_plan(large_df.join(wide_df, "key"))
    assert "Broadcast" not in get_query_plan(
        large_df.join(guard_broadcast(wide_df), "key")
    )
    assert "Broadcast" not in get_query_plan(lookup(large_df, wide_df, ["key"]))
    assert "SortMergeJoin LeftOuter" in get_query_plan(
        lookup(spark.range(3000).toDF("key"), wide_df, ["key"], "left")
    )


def test_slot_pruning_keeps_scan_size_stable_as_table_grows(spark, tmp_path):
    def count_scanned_rows(row_count: int) -> int:
        ids_df = spark.range(row_count, numPartitions=1).selectExpr(
            "concat('I', id) AS key"
        )
        sort_by_slot(ids_df, "key").write.parquet(f"{tmp_path}/{row_count}")
        pruned_df = prune_by_slot(
            spark.read.parquet(f"{tmp_path}/{row_count}"),
            ids_df.filter("key = 'I7'"),
            "key",
        )
        assert ("I7",) in pruned_df.collect()
        scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert (
        0 < count_scanned_rows(1_000_000) <= 1.1 * count_scanned_rows(100_000) < 50_000
    )


def test_overlap_filter_covers_all_periods_and_skips_large_gaps(spark):
    periods = [(start, start + 1) for start in (*range(0, 300, 3), 1000, 1001, 5000)]
    matched_ids = set(values(spark.range(6000).filter(overlaps(periods, "id")), "id"))
    assert (
        {bound for period in periods for bound in period}
        <= matched_ids
        <= {*range(300), 1000, 1001, 1002, 5000, 5001}
    )
    assert spark.range(5).filter(overlaps([], "id")).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_prefilters_large_table_with_broadcast_semi_join(spark, skewed, how):
    lookup_df = spark.range(2_000_000).selectExpr("nullif(id * 2, 0) AS key")
    actual_df = lookup(skewed, lookup_df, ["key"], how, nulls_match=True)
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(actual_df)
    assert_same_rows(actual_df, join(skewed, lookup_df, ["key"], how, nulls_match=True))


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_contiguous_across_slices(spark):
    df = spark.range(ROW_COUNT).selectExpr(
        "if(id % 100 = 0, 'few', 'many') AS series", "sha1(string(id)) AS name"
    )
    expected = (
        row_number().over(Window.partitionBy("series").orderBy("name")).cast("bigint")
    )
    assert_same_rows(
        number_rows(df, "series", ["name"], "number"), df.withColumn("number", expected)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("key", [["key"], []])
def test_sliced_windows_match_native_windows(skewed, key):
    groups = (
        OrderedGroups.of(skewed, key, ["id"])
        if key
        else OrderedGroups.all_large(key, ["id"])
    )
    value_col = col("value")
    actual_df = groups.annotate(
        skewed,
        before=rows_before(),
        highest=max_before(value_col),
        whole=group_sum(value_col),
        last=previous_row("value"),
        next=next_row("value"),
    )
    window = Window.partitionBy(*key).orderBy("id")
    expected_df = skewed.withColumns(
        {
            "before": row_number().over(window).cast("bigint") - 1,
            "highest": F.max(value_col).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "whole": F.sum(value_col).over(Window.partitionBy(*key)),
            "last": lag(struct("value")).over(window),
            "next": lead(struct("value")).over(window),
        }
    )
    assert_same_rows(actual_df, expected_df)
    assert get_max_partition_size(actual_df) < ROW_COUNT / 4


@pytest.mark.parametrize("shape", ["chain", "hub", "scattered"])
def test_connected_components_match_brute_force(spark, shape):
    rng = Random(0)
    nodes = rng.sample(range(10_000), 300)
    pairs = {
        "chain": [
            (node, index + offset)
            for index, node in enumerate(nodes)
            for offset in (0, 1)
        ],
        "hub": [(node, 0) for node in nodes],
        "scattered": [(rng.choice(nodes), rng.randrange(300)) for _ in range(350)],
    }[shape]
    components: list[set] = []
    for key in {key for _, key in pairs}:
        members = {node for node, node_key in pairs if node_key == key}
        components = [c for c in components if not c & members] + [
            members.union(*(c for c in components if c & members))
        ]

    df = spark.sql(f"VALUES {', '.join(map(str, pairs))} AS t(name, key)")
    actual = values(group_by_shared_keys(df, "name", ["key"]), "name", "group_id")
    assert actual == sorted(
        (node, min(component))
        for component in components
        if len(component) > 1
        for node in component
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.of(spark.range(20_000), "id", capacity=20_000)
    matches_df = bloom_filter.probe(spark.range(40_000), "id", "passes").filter(
        "passes"
    )
    true_positives, false_positives = matches_df.agg(
        count_if(col("id") < 20_000), count_if(col("id") >= 20_000)
    ).first()
    assert true_positives == 20_000
    assert false_positives < 200
    assert_same_rows(
        bloom_filter.screen(spark.range(40_000), col("id"), "passes").filter("passes"),
        matches_df,
    )


def test_distinguishes_exact_duplicates_from_conflicts(spark):
    df = spark.sql(
        "VALUES ('once', 1), ('copy', NULL), ('copy', NULL), ('clash', NULL), ('clash', 1) AS t(key, v)"
    )
    assert values(flag_duplicates(df, "key").filter("NOT may_repeat"), "key") == [
        "once"
    ]
    assert values(deduplicate_by_key(df, "key").filter("is_conflict"), "key") == [
        "clash"
    ]


@pytest.mark.usefixtures("as_if_large")
def test_single_pass_duplicate_flagging_shuffles_once_and_reduces_skew(spark, skewed):
    df = skewed.union(spark.sql("VALUES (-1L, -1L, 0L)"))
    flagged_df = flag_duplicates_single_pass(df, "key", df)
    assert get_query_plan(flagged_df).count(") Exchange") == 1
    assert_same_rows(flagged_df, flag_duplicates(df, "key"))
    assert get_max_partition_size(flagged_df) < ROW_COUNT / 3


def test_enforce_reports_each_violated_constraint(spark):
    df = spark.sql("VALUES (1), (1), (NULL), (9) AS t(id)")
    checks = {
        "primary key": key_violations(df, ["id"]),
        "foreign key": foreign_key_violations(df, spark.range(5), ["id"]),
        "positive": df.filter("id < 0"),
    }
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce(checks)
    assert exc_info.value.counts == {"primary key": 2, "foreign key": 1}


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
