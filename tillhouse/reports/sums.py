"""Aggregates shared by the reports, in a form that can be rolled up.

Only the product dimension can be too large to broadcast, and sales are heavily skewed towards a few products.
A report by product line may therefore pre-aggregate sales by product before joining to the product lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.amounts import single_value
from tillhouse.operators.joins import lookup
from tillhouse.operators.sizes import is_broadcastable, prevent_broadcast
from tillhouse.schemas import MONEY_SUM, PRODUCT, RATING_SUM

# Each measure's aggregate expression over sales, and the function that merges its partial results.
_AGGREGATES = {
    "sale_count": ("count(*)", "sum"),
    "total_sum": ("sum(total)", "sum"),
    "bill_count": ("count(total)", "sum"),
    "rating_sum": ("sum(rating)", "sum"),
    "rating_count": ("count(rating)", "sum"),
    "customer_id": ("min(customer_id)", "min"),
}
_SUM_TYPES = {"total_sum": MONEY_SUM, "rating_sum": RATING_SUM}


def sales_aggregates() -> list[Column]:
    """Return all sales aggregates used by the reports. The optimiser prunes those a query does not use."""
    mergeable = [
        _cast_aggregate(name, agg_sql) for name, (agg_sql, _) in _AGGREGATES.items()
    ]
    return [*mergeable, single_value("total").alias("single_total")]


def aggregate_by_product_line(
    sales: DataFrame, products: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Aggregate sales by `product_line` and the `group_by` columns, excluding sales with no match in `products`."""
    if is_broadcastable(products):
        return (
            lookup(sales, products, [PRODUCT.id])
            .groupBy("product_line", *group_by)
            .agg(*sales_aggregates())
        )
    return roll_up_to_product_line(
        sales.groupBy(PRODUCT.id, *group_by).agg(*sales_aggregates()),
        products,
        group_by,
    )


def roll_up_to_product_line(
    by_product: DataFrame, products: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Roll up product-level aggregates to `product_line` and the `group_by` columns."""
    aggregates = [
        _cast_aggregate(name, f"{merge_func}({name})")
        for name, (_, merge_func) in _AGGREGATES.items()
    ]
    return (
        by_product.join(prevent_broadcast(products), PRODUCT.id)
        .groupBy("product_line", *group_by)
        .agg(*aggregates)
    )


def _cast_aggregate(name: str, agg_sql: str) -> Column:
    expression = (
        f"CAST({agg_sql} AS {_SUM_TYPES[name].simpleString()})"
        if name in _SUM_TYPES
        else agg_sql
    )
    return expr(f"{expression} AS {name}")
