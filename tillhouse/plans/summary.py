"""Control totals and record reconciliation for a rebuild, computed from the warehouse tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillhouse.functions.amounts import round_to_cents, sum_or_zero
from tillhouse.operators.joins import union_all
from tillhouse.plans import load, normalise, star
from tillhouse.schemas import EXACT_SUM, FACT_SALES, LAYER_TABLES, QUALITY_LOG
from tillhouse.sources.tables import TableSource


def table_summary(source: TableSource) -> DataFrame:
    """Return control totals: row count per table, revenue per layer and the number of failed checks."""
    summaries = []
    for table in (*LAYER_TABLES, QUALITY_LOG):
        agg_exprs = [lit(table.name).alias("table_name"), count("*").alias("row_count")]
        if "total" in table.columns:
            agg_exprs.append(
                sum_or_zero(round_to_cents("total"), EXACT_SUM).alias("total_sum")
            )
        if table is QUALITY_LOG:
            agg_exprs.append(
                count_if(col("check_result") == "FAIL").alias("failed_checks")
            )
        summaries.append(source.read(table.name).agg(*agg_exprs))
    return union_all(summaries)


def record_funnel(source: TableSource) -> DataFrame:
    """Count the source records by final `stage` and `outcome`. The counts sum to the total records in the exports.

    The outcome is either `published` or the reason that stage rejected the records.
    """
    is_loaded = col("status") == "loaded"
    dropped_count = when(is_loaded, col("incomplete_count")).otherwise(
        col("record_count")
    )
    reason, one = col("reason"), lit(1)

    def read_outcomes(
        table: str, stage: str, outcome: Column, record_count: Column
    ) -> DataFrame:
        return (
            source.read(table)
            .select(lit(stage), outcome, record_count)
            .toDF("stage", "outcome", "records")
        )

    return (
        union_all(
            [
                read_outcomes(
                    load.FILE_STATUSES,
                    "load",
                    coalesce(reason, lit("missing_field")),
                    dropped_count,
                ),
                read_outcomes(normalise.REJECTED_SALES, "normalise", reason, one),
                read_outcomes(star.REJECTED_SALES.name, "star", reason, one),
                read_outcomes(FACT_SALES.name, "star", lit("published"), one),
            ]
        )
        .filter(col("records") > 0)
        .groupBy("stage", "outcome")
        .agg(F.sum("records").alias("record_count"))
    )
