"""Subtotals over every combination of year, city, product line and payment method.

Counting distinct products inside a cube would shuffle each sale sixteen times. Instead, sales are pre-aggregated
into cells, one per product and combination of all four fields. Within each group, a product is counted only at
its first cell, which makes the distinct counts additive. A product has few cells regardless of its sales volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, get, lag, struct, year

from tillhouse.functions.amounts import safe_divide
from tillhouse.functions.conditions import all_of
from tillhouse.schemas import MONEY_SUM

# Each field's bit in the `rolled_up` grouping id, set when that field is rolled up.
FIELD_WEIGHTS = {"year_no": 8, "city": 4, "product_line": 2, "payment_method": 1}

# A product belongs to one product line. Every subset of the other three fields is a prefix of one of these sort orders.
_CELL_ORDERS = {
    "before_by_year": ("year_no", "city", "payment_method"),
    "before_by_city": ("city", "payment_method"),
    "before_by_payment": ("payment_method", "year_no"),
}


def subtotals(model: DataFrame) -> DataFrame:
    """Return sale count, revenue, mean bill and exact distinct product count per group. Rolled-up fields are null."""
    metrics = {
        "sale_count": count("*"),
        "total_sum": F.sum("total"),
        "bill_count": count("total"),
    }
    metric_sums = [F.sum(name).alias(name) for name in metrics]
    window = Window.partitionBy("product_id")
    prev_cells = {
        name: lag(struct(*order)).over(window.orderBy(*order))
        for name, order in _CELL_ORDERS.items()
    }
    first_flags = {
        f"firsts_{grouping_id}": _is_first_cell(grouping_id)
        for grouping_id in range(2 ** len(FIELD_WEIGHTS))
    }
    pre_aggregated = (
        model.withColumn("year_no", year("full_date"))
        .groupBy(*FIELD_WEIGHTS, "product_id")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .withColumns(prev_cells)
        .groupBy(*FIELD_WEIGHTS)
        .agg(
            *metric_sums,
            *[count_if(is_first).alias(name) for name, is_first in first_flags.items()],
        )
    )
    cube = pre_aggregated.cube(*FIELD_WEIGHTS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *metric_sums,
        array(*map(F.sum, first_flags)).alias("firsts"),
    )
    return cube.select(
        "rolled_up",
        *FIELD_WEIGHTS,
        "sale_count",
        col("total_sum").cast(MONEY_SUM),
        safe_divide(col("total_sum"), col("bill_count")).alias("mean_bill"),
        get("firsts", "rolled_up").alias("product_count"),
    )


def _is_first_cell(grouping_id: int) -> Column:
    keys = [
        field
        for field, bit in FIELD_WEIGHTS.items()
        if not grouping_id & bit and field != "product_line"
    ]
    prev_cell = col(
        next(
            name
            for name, order in _CELL_ORDERS.items()
            if set(order[: len(keys)]) == set(keys)
        )
    )
    return prev_cell.isNull() | ~all_of(
        col(field).eqNullSafe(prev_cell[field]) for field in keys
    )
