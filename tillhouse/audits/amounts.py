"""Audits of stored amounts and repair of swapped measures."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when
from pyspark.sql.types import DecimalType

from tillhouse.functions.amounts import overflows, sum_or_zero
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import OrderedGroups, group_sum, sum_before
from tillhouse.operators.sizes import materialise_unless_small
from tillhouse.schemas import MONEY, NDS_SALES, PERCENTAGE
from tillhouse.sources.warehouse import Transaction

TAX_RATE = Decimal("0.05")
TOLERANCE = Decimal("0.01")
OUTLIER_IQR_MULTIPLIER = 3


def check_amount_consistency(sales: DataFrame) -> DataFrame:
    """Count, per store and rule, the sales whose tax, total or income is inconsistent with price and quantity.

    `sales` must include the product's `unit_price`. Each rule skips rows where either side is null.
    """
    net_sales = col("unit_price") * col("quantity")
    discrepancies = {
        "tax": col("tax_5_percent") - net_sales * TAX_RATE,
        "total": col("total") - net_sales - col("tax_5_percent"),
        "income": col("gross_income") - net_sales + col("cogs"),
    }
    rule_metrics = [
        struct(
            lit(rule).alias("rule_name"),
            count(rule).alias("checked_count"),
            count_if(col(rule) > TOLERANCE).alias("failed_count"),
            sum_or_zero(
                when(col(rule) > TOLERANCE, col(rule)), DecimalType(32, 4)
            ).alias("gap_sum"),
        )
        for rule in discrepancies
    ]
    return (
        sales.select(
            "branch_id",
            *[F.abs(diff).alias(rule) for rule, diff in discrepancies.items()]
        )
        .groupBy("branch_id")
        .agg(array(*rule_metrics).alias("findings"))
        .select("branch_id", inline("findings"))
    )


def repair_measures(txn: Transaction, sales: DataFrame) -> DataFrame:
    """Overwrite the sales table with swapped income and margin values corrected, and return the repaired rows.

    A row counts as swapped if its margin, and not its income, equals the total minus tax and cost of goods.
    """
    income = col("gross_income")
    margin = col("gross_margin_percentage")
    looks_swapped = _is_expected_income(margin) & ~_is_expected_income(income)
    was_swapped = looks_swapped & ~overflows("gross_income", PERCENTAGE)
    flagged = sales.withColumn("was_swapped", was_swapped.eqNullSafe(True))
    repaired = flagged.withColumns(
        {
            "gross_income": when(col("was_swapped"), margin.cast(MONEY)).otherwise(
                income
            ),
            "gross_margin_percentage": when(
                col("was_swapped"), income.try_cast(PERCENTAGE)
            ).otherwise(margin),
        }
    )
    stored = txn.replace_labelled(NDS_SALES.name, repaired, "was_swapped")
    return stored.filter("was_swapped").drop("was_swapped")


def find_iqr_outliers(
    sales: DataFrame, iqr_multiplier: int = OUTLIER_IQR_MULTIPLIER
) -> DataFrame:
    """Return bills more than `iqr_multiplier` interquartile ranges above their product line's upper quartile."""
    bills = sales.filter(col("total") > 0).select("invoice_id", "product_line", "total")
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    with_quartiles = lookup(
        bills,
        materialise_unless_small(_compute_quartiles(bills)),
        ["product_line"],
        nulls_match=True,
    )
    return with_quartiles.filter(col("total") > q3 + iqr_multiplier * (q3 - q1))


def _compute_quartiles(bills: DataFrame) -> DataFrame:
    """Compute exact quartiles per product line from the cumulative counts of its distinct totals."""
    histogram = bills.groupBy("product_line", "total").count()
    ranked = OrderedGroups.all_large(["product_line"], ["total"]).annotate(
        histogram, below=sum_before(col("count")), size=group_sum(col("count"))
    )

    def quartile(n: int) -> Column:
        return F.min(
            when(4 * (col("below") + col("count")) >= n * col("size"), col("total"))
        )

    return ranked.groupBy("product_line").agg(
        quartile(1).alias("lower_quartile"), quartile(3).alias("upper_quartile")
    )


def _is_expected_income(value: Column) -> Column:
    return F.abs(col("total") - col("tax_5_percent") - col("cogs") - value) <= TOLERANCE
