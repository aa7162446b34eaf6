"""Revenue and profit analysis by product and product line."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    greatest,
    lit,
    row_number,
    struct,
    when,
    year,
)
from pyspark.sql.types import DecimalType

from tillhouse.functions.amounts import coalesce_zero, safe_divide
from tillhouse.functions.conditions import all_present, first_matching_label
from tillhouse.operators.ordered import (
    OrderedGroups,
    group_sum,
    rows_before,
    sum_before,
)
from tillhouse.operators.sizes import materialise_unless_small
from tillhouse.schemas import MONEY_SUM

# Exclusive upper bound per class on the cumulative revenue percentage of higher-ranked products.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}
NEGLIGIBLE_EFFECT = 1e-6

_PROFIT_TYPE = DecimalType(30, 2)


def rank_top_products(
    sales: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each store's top products per year by revenue, with their share of its revenue from known products.

    `sales` must include `full_date`. Spark limits each partition to its `top_n` rows before the ranking
    shuffle, so a large store does not end up in a single task.
    """
    group_keys = ["branch_id", "year_no"]
    product_totals = (
        sales.filter(all_present("full_date", "total"))
        .groupBy("branch_id", year("full_date").alias("year_no"), "product_id")
        .agg(F.sum("total").alias("revenue"))
    )
    revenues = materialise_unless_small(product_totals.join(products, "product_id"))
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("revenue"), "product_id")
    )
    top_products = revenues.withColumn("place", rank).filter(col("place") <= top_n)
    store_totals = revenues.groupBy(*group_keys).agg(
        F.sum("revenue").alias("store_revenue")
    )
    return top_products.join(store_totals, group_keys).select(
        *group_keys,
        "place",
        "product_id",
        "product_line",
        "unit_price",
        "revenue",
        safe_divide(col("revenue"), col("store_revenue")).alias("revenue_share"),
    )


def assign_abc_classes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all products by revenue and classify them as A (first 80% of revenue), B (next 15%) or C (the rest)."""
    product_totals = sales.groupBy("product_id").agg(F.sum("total").alias("revenue"))
    revenues = products.join(product_totals, "product_id", "left").select(
        "product_id",
        coalesce_zero("revenue").alias("revenue"),
        (-coalesce_zero("revenue")).alias("descending"),
    )
    positive_revenue = greatest("revenue", lit(0))
    ranked = OrderedGroups.all_large([], ["descending", "product_id"]).annotate(
        revenues,
        better=rows_before(),
        revenue_before=sum_before(positive_revenue),
        all_revenue=group_sum(positive_revenue),
    )
    class_conditions = {
        name: (col("revenue") > 0)
        & (col("revenue_before") * 100 < col("all_revenue") * percentage)
        for name, percentage in ABC_CLASS_THRESHOLDS.items()
    }
    return ranked.select(
        "product_id",
        "revenue",
        (col("better") + 1).alias("place"),
        col("revenue_before").cast(MONEY_SUM),
        first_matching_label(class_conditions, "C").alias("abc_class"),
    )


def compute_margin_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each product line's year-over-year gross profit change into volume, price and cost effects.

    `sales` must include `product_line`, `unit_price` and `full_date`. Refunds are excluded.
    """
    yearly_totals = (
        sales.filter(
            (col("quantity") > 0) & all_present("cogs", "unit_price", "full_date")
        )
        .groupBy("product_line", year("full_date").alias("year_no"))
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(col("unit_price") * col("quantity"))
            .cast(_PROFIT_TYPE)
            .alias("net_sales"),
            F.sum("cogs").alias("costs"),
        )
        .withColumn("profit", (col("net_sales") - col("costs")).cast(_PROFIT_TYPE))
    )
    prior_year = (
        Window.partitionBy("product_line").orderBy("year_no").rangeBetween(-1, -1)
    )
    yoy = yearly_totals.withColumn(
        "last", first(struct("units", "net_sales", "costs", "profit")).over(prior_year)
    )

    def per_unit_change(amount_col: str) -> Column:
        return _amount_per_unit(amount_col, "units") - _amount_per_unit(
            f"last.{amount_col}", "last.units"
        )

    effects = {
        "volume_effect": (col("units") - col("last.units"))
        * _amount_per_unit("last.profit", "last.units"),
        "price_effect": per_unit_change("net_sales") * col("units"),
        "cost_effect": -per_unit_change("costs") * col("units"),
    }
    return yoy.withColumns(
        {
            name: when(F.abs(effect) <= NEGLIGIBLE_EFFECT, 0.0).otherwise(effect)
            for name, effect in effects.items()
        }
    ).drop("costs", "last")


def _amount_per_unit(amount_col: str, units_col: str) -> Column:
    # Whole cents are exact as doubles, so an unchanged unit price gives an effect of exactly zero.
    return safe_divide(col(amount_col) * 100, col(units_col)) / 100
