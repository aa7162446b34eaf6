"""Estimate the price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)


def fit_elasticity_by_line(sales: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price per product line, in a single aggregation.

    `sales` must include `product_line` and `unit_price`. The estimates are null unless both price and quantity vary.
    """
    log_quantity = log("quantity")
    log_price = log("unit_price")
    has_variance = (F.min("unit_price") < F.max("unit_price")) & (
        F.min("quantity") < F.max("quantity")
    )
    regression_funcs = {
        "elasticity": regr_slope,
        "intercept": regr_intercept,
        "r_squared": regr_r2,
    }
    return (
        sales.filter((col("quantity") > 0) & (col("unit_price") > 0))
        .groupBy("product_line")
        .agg(
            count("*").alias("sale_count"),
            *[
                when(has_variance, func(log_quantity, log_price)).alias(name)
                for name, func in regression_funcs.items()
            ],
        )
    )
