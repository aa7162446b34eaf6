"""Invoice version history, correction statistics and daily restatements derived from the till feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from tillhouse.functions.amounts import round_to_cents, safe_divide, sum_or_zero
from tillhouse.functions.dates import utc_date
from tillhouse.incremental.deliveries import ORDERING_COLUMNS
from tillhouse.operators.ordered import (
    OrderedGroups,
    next_row,
    previous_row,
    rows_before,
)
from tillhouse.schemas import SOURCE_SUM, SALE_FIELDS
from tillhouse.sources.warehouse import Transaction

INVOICE_HISTORY = "invoice_history"

_VALUE_COLUMNS = tuple(field for field in SALE_FIELDS if field != "invoice_id")
_TRACKED_COLUMNS = ("is_void", *_VALUE_COLUMNS)


def write_history(draft: Transaction, feed: DataFrame) -> None:
    """Write every version of each invoice with its validity period (SCD Type 2).

    A delivery starts a new version if it differs from the previous delivery. An unchanged resend does not
    create a version, but reverting to older values does.
    """
    invoice_groups, changes = _detect_version_changes(feed)
    versions = invoice_groups.annotate(
        changes.drop("earlier"), older=rows_before(), newer=next_row("received_at")
    ).select(
        "invoice_id",
        (col("older") + 1).cast("int").alias("version_no"),
        "delivery_id",
        *_TRACKED_COLUMNS,
        col("received_at").alias("valid_from"),
        col("newer.received_at").alias("valid_to"),
        isnull("newer").alias("is_current"),
    )
    draft.replace(INVOICE_HISTORY, versions)


def count_corrections_by_field(feed: DataFrame) -> DataFrame:
    """Return the count and share of corrections that changed each sale field, to identify common till errors.

    A correction is a non-void version that directly follows another non-void version of the same invoice.
    """
    _, changes = _detect_version_changes(feed)
    metrics = []
    for field in _VALUE_COLUMNS:
        changed_count = count_if(~col(field).eqNullSafe(col(f"earlier.{field}")))
        share = safe_divide(changed_count, count("*"))
        metrics.append(
            struct(
                lit(field).alias("field_name"),
                changed_count.alias("changed_count"),
                share.alias("share"),
            )
        )
    corrections = changes.filter(~col("is_void") & ~col("earlier.is_void"))
    return corrections.agg(array(*metrics).alias("figures")).select(inline("figures"))


def compute_restatements(feed: DataFrame) -> DataFrame:
    """Compare each UTC day's invoice count and revenue as of the end of that day with the final values.

    Only an invoice's last delivery of the day can be current at midnight. Deduplicating first leaves at
    most one row per invoice and calendar day, which bounds the size of each window partition.
    """
    sale = struct(
        *ORDERING_COLUMNS,
        "is_void",
        utc_date("sold_at").alias("sale_date"),
        round_to_cents("total").alias("total"),
    )
    daily_latest = (
        feed.filter(isnotnull("invoice_id"))
        .groupBy("invoice_id", utc_date("received_at").alias("received_on"))
        .agg(F.max(sale).alias("sale"))
        .withColumn(
            "replaced_on",
            lead("received_on").over(
                Window.partitionBy("invoice_id").orderBy("received_on")
            ),
        )
        .select("received_on", "replaced_on", "sale.*")
    )
    sale_date = col("sale_date")
    is_final = isnull("replaced_on")
    was_reported = (col("received_on") <= sale_date) & (
        is_final | (col("replaced_on") > sale_date)
    )
    return (
        daily_latest.filter(
            ~col("is_void") & sale_date.isNotNull() & (was_reported | is_final)
        )
        .groupBy(sale_date)
        .agg(
            count_if(was_reported).alias("reported_count"),
            sum_or_zero(when(was_reported, col("total")), SOURCE_SUM).alias(
                "reported_total"
            ),
            count_if(is_final).alias("final_count"),
            sum_or_zero(when(is_final, col("total")), SOURCE_SUM).alias("final_total"),
        )
        .withColumn(
            "restated_by", (col("final_total") - col("reported_total")).cast(SOURCE_SUM)
        )
    )


def _detect_version_changes(feed: DataFrame) -> tuple[OrderedGroups, DataFrame]:
    """Return the ordered invoice groups and the deliveries that start a version, with previous values in `earlier`."""
    deliveries = feed.filter(isnotnull("invoice_id"))
    invoice_groups = OrderedGroups.of(deliveries, ["invoice_id"], ORDERING_COLUMNS)
    if invoice_groups.is_hot is not None:
        # Deduplicate hot keys: duplicates never start a version, and their tied sort keys prevent range splitting.
        deliveries = deliveries.filter(~invoice_groups.is_hot).unionByName(
            deliveries.filter(invoice_groups.is_hot).distinct()
        )
    with_previous = invoice_groups.annotate(
        deliveries, earlier=previous_row(*_TRACKED_COLUMNS)
    )
    return invoice_groups, with_previous.filter(
        ~struct(*_TRACKED_COLUMNS).eqNullSafe(col("earlier"))
    )
