"""Permissive load: raw records are validated per row, so an invalid value rejects the row rather than the file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from tillhouse.functions.amounts import coalesce_zero
from tillhouse.functions.conditions import first_matching_label
from tillhouse.functions.records import (
    all_well_formed,
    any_missing,
    is_malformed,
    is_missing,
    malformed_fields,
    missing_fields,
    staging_columns,
    typed,
)
from tillhouse.operators.copies import deduplicate_by_key, flag_duplicates
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.sizes import materialise_unless_small
from tillhouse.schemas import RECORD_FIELDS, STAGING
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import Transaction

QUARANTINE = "quarantined_records"

_DUPLICATE_INVOICES = "repeated_raw_invoices"


def stage_clean_records(draft: Transaction, raw_df: DataFrame) -> None:
    """Overwrite staging with the deduplicated valid records, excluding invoices with conflicting versions."""
    valid = (
        flag_duplicates(raw_df, "invoice_id")
        .filter(_is_valid_record())
        .select(*staging_columns(), "may_repeat")
    )
    draft.route(
        valid, "may_repeat", {"false": STAGING.name, "true": _DUPLICATE_INVOICES}
    )
    deduplicated = deduplicate_by_key(draft.read(_DUPLICATE_INVOICES), "invoice_id")
    draft.append(
        STAGING.name, deduplicated.filter(~col("is_conflict")).drop("is_conflict")
    )
    draft.drop(_DUPLICATE_INVOICES)


def quarantine_records(draft: Transaction, raw_df: DataFrame) -> None:
    """Quarantine every record that cannot be staged, unchanged, with its `reason` and `bad_fields`."""
    suspect = materialise(
        flag_duplicates(raw_df, "invoice_id").filter(
            col("may_repeat") | ~_is_valid_record()
        )
    )
    invoices = deduplicate_by_key(
        suspect.filter(_is_valid_record()).select(*map(typed, RECORD_FIELDS)),
        "invoice_id",
    )
    conflicts = materialise_unless_small(
        invoices.filter("is_conflict").select("invoice_id", "is_conflict")
    )
    reason_expr = first_matching_label(
        {
            "incomplete": any_missing(),
            "malformed": ~all_well_formed(),
            "conflict": col("is_conflict"),
        }
    )
    reason = col("reason")
    bad_fields = when(reason == "incomplete", missing_fields()).when(
        reason == "malformed", malformed_fields()
    )
    labelled = lookup(suspect, conflicts, ["invoice_id"], "left").select(
        *RECORD_FIELDS, reason_expr.alias("reason")
    )
    draft.replace(
        QUARANTINE,
        labelled.filter(isnotnull("reason")).withColumn("bad_fields", bad_fields),
    )


def profile_fields(raw_df: DataFrame) -> DataFrame:
    """Return each field's missing, malformed and distinct counts, maximum length and most frequent value.

    Values are aggregated first, so each distinct value is validated only once.
    """
    value_counts = (
        raw_df.unpivot([], list(RECORD_FIELDS), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    all_fields = raw_df.sparkSession.range(1).select(
        explode(lit(list(RECORD_FIELDS))).alias("field_name")
    )
    malformed = coalesce(
        *[
            when(col("field_name") == field, is_malformed(field, "value"))
            for field in RECORD_FIELDS
        ]
    )
    non_missing_value = when(~is_missing("value"), col("value"))
    most_frequent = F.min(
        when(non_missing_value.isNotNull(), struct(-col("count"), "value", "count"))
    )
    return (
        union_all([value_counts, all_fields])
        .groupBy("field_name")
        .agg(
            _count_rows_where(is_missing("value")).alias("missing_count"),
            _count_rows_where(malformed).alias("malformed_count"),
            count(non_missing_value).alias("distinct_count"),
            F.max(length(non_missing_value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            most_frequent["count"].alias("top_count"),
        )
    )


def _is_valid_record() -> Column:
    return ~any_missing() & all_well_formed()


def _count_rows_where(condition: Column) -> Column:
    return coalesce_zero(F.sum(when(condition, col("count"))))
