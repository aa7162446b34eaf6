"""Association rule mining over purchase attributes."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    col,
    concat,
    explode,
    get,
    grouping,
    isnotnull,
    lit,
    size,
)

from tillhouse.functions.conditions import all_of
from tillhouse.sources.scratch import materialise

ATTRIBUTE_COLUMNS = (
    "city",
    "customer_type",
    "gender",
    "payment_method",
    "product_line",
)


def mine_association_rules(
    staging: DataFrame,
    min_support: Fraction = Fraction(1, 200),
    min_confidence: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Return the single-consequent association rules that meet `min_support` and `min_confidence`.

    A purchase has at most one item per column, so a cube over the five columns counts every itemset
    in one pass. Each subset of columns has at most 1 / `min_support` frequent itemsets.
    """
    row_count = staging.count()
    attribute_counts = staging.groupBy(*ATTRIBUTE_COLUMNS).count()
    itemset = array_compact(
        array(*[concat(lit(f"{column}="), column) for column in ATTRIBUTE_COLUMNS])
    )
    has_no_null = all_of(
        (grouping(column) == 1) | isnotnull(column) for column in ATTRIBUTE_COLUMNS
    )
    frequent_itemsets = materialise(
        attribute_counts.cube(*ATTRIBUTE_COLUMNS)
        .agg(F.sum("count").alias("rows"), has_no_null.alias("has_no_null"))
        .filter(
            col("has_no_null")
            & _meets_min_ratio(col("rows"), min_support, lit(row_count).cast("bigint"))
        )
        .select(itemset.alias("traits"), "rows")
    )

    rules = (
        frequent_itemsets.filter(size("traits") > 1)
        .select(
            "traits",
            col("rows").alias("rule_count"),
            explode("traits").alias("conclusion"),
        )
        .withColumn("premise", array_except("traits", array("conclusion")))
    )
    antecedents = frequent_itemsets.toDF("premise", "premise_count")
    consequents = frequent_itemsets.filter(size("traits") == 1).select(
        get("traits", 0).alias("conclusion"), col("rows").alias("conclusion_count")
    )
    confidence = col("rule_count") / col("premise_count")
    return (
        rules.join(antecedents, "premise")
        .filter(
            _meets_min_ratio(col("rule_count"), min_confidence, col("premise_count"))
        )
        .join(consequents, "conclusion")
        .select(
            array_join("premise", " & ").alias("premise"),
            "conclusion",
            "rule_count",
            confidence.alias("confidence"),
            (confidence * row_count / col("conclusion_count")).alias("lift"),
        )
    )


def _meets_min_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return count * min_ratio.denominator >= total * min_ratio.numerator
