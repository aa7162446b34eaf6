"""Filter the model by the marks that users select on the dashboard.

A selection is a set of marks. Each mark specifies values for one set of fields, and a sale belongs to the
selection if it matches any of its marks. Nulls never match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    dayofmonth,
    explode,
    lit,
    month,
    size,
    sort_array,
    struct,
)

from tillhouse.functions.amounts import coalesce_zero, safe_divide, sum_or_zero
from tillhouse.operators.joins import lookup, union_all
from tillhouse.reports.parameters import DEFAULTS, Parameters
from tillhouse.schemas import MONEY_SUM

# The join keys for each mark type. Marks of type "everything" have no keys and match all sales.
FIELD_SETS = {
    "flag": ("customer_flag",),
    "month_day": ("month_no", "day_no"),
    "store_payment": ("branch_code", "city", "payment_method"),
    "group_line": ("customer_type", "gender", "product_line"),
    "line": ("product_line",),
}


def selected_sales(
    model: DataFrame, marks: DataFrame, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Filter the model to rows matching any mark. The columns are unchanged, so any sheet can use the result."""
    with_sale_struct = model.withColumn("sale", struct("*"))
    return (
        _with_matches(with_sale_struct, marks, parameters)
        .filter(size(_selection_ids()) > 0)
        .select("sale.*")
    )


def totals_by_selection(
    model: DataFrame, marks: DataFrame, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return the sale count, revenue and mean rating per selection, including selections with no sales."""
    return (
        union_all(
            [
                _partial_sums_by_selection(model, marks, parameters),
                marks.select("selection_id"),
            ]
        )
        .groupBy("selection_id")
        .agg(
            coalesce_zero(F.sum("sale_count")).alias("sale_count"),
            sum_or_zero("total_sum", MONEY_SUM).alias("total_sum"),
            safe_divide(F.sum("rating_sum"), F.sum("rating_count")).alias(
                "rating_mean"
            ),
        )
    )


def breakdown_by_selection(
    model: DataFrame,
    marks: DataFrame,
    by: Sequence[str],
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Return the sale count and revenue per selection and group, as shown on a sheet filtered by that selection."""
    grouped = _partial_sums_by_selection(model, marks, parameters, by).groupBy(
        "selection_id", *by
    )
    return grouped.agg(
        F.sum("sale_count").alias("sale_count"),
        F.sum("total_sum").cast(MONEY_SUM).alias("total_sum"),
    )


def _partial_sums_by_selection(
    model: DataFrame, marks: DataFrame, parameters: Parameters, by: Sequence[str] = ()
) -> DataFrame:
    """Return partial sums per `selection_id`, pre-aggregating sales with the same matches before the explode."""
    partial_sums = (
        _with_matches(model, marks, parameters)
        .groupBy(*FIELD_SETS, *by)
        .agg(
            count("*").alias("sale_count"),
            F.sum("total").alias("total_sum"),
            count("rating").alias("rating_count"),
            F.sum("rating").alias("rating_sum"),
        )
    )
    return partial_sums.withColumn("selection_id", explode(_selection_ids())).drop(
        *FIELD_SETS
    )


def _with_matches(
    model: DataFrame, marks: DataFrame, parameters: Parameters
) -> DataFrame:
    """Add one array column per field set, holding the ids of the selections that match the sale on those fields.

    Marks are first grouped by their join keys, so each lookup matches at most one row. This avoids join
    fan-out and the shuffle needed to deduplicate sales afterwards.
    """
    enriched = model.withColumns(
        {
            "customer_flag": parameters.in_customer_group().eqNullSafe(True),
            "month_no": month("full_date"),
            "day_no": dayofmonth("full_date"),
        }
    )
    # A sale's flag is never null, so an "everything" mark is equivalent to selecting both flag values.
    match_all_marks = marks.filter(col("field_set") == "everything").select(
        "selection_id",
        lit("flag").alias("field_set"),
        explode(lit([True, False])).alias("customer_flag"),
    )
    marks = union_all([marks, match_all_marks])
    for field_set, join_keys in FIELD_SETS.items():
        grouped_marks = marks.filter(col("field_set") == field_set).groupBy(*join_keys)
        selections = grouped_marks.agg(
            sort_array(collect_set("selection_id")).alias(field_set)
        )
        enriched = lookup(enriched, selections, join_keys, "left")
    return enriched


def _selection_ids() -> Column:
    return array_distinct(
        concat(*[coalesce(field_set, array()) for field_set in FIELD_SETS])
    )
