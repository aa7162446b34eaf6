"""Export stored sales back to CSV, so that history can be shared or preserved across a full rebuild.

Only records that the strict load would accept are written, so reloading the directory drops no rows.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    day,
    isnotnull,
    isnull,
    lit,
    month,
    substring,
    when,
    year,
)

from tillhouse.functions.conditions import first_matching_label
from tillhouse.functions.dates import hour_of_day, month_start
from tillhouse.functions.records import all_well_formed, any_missing, typed
from tillhouse.operators.copies import deduplicate_by_key, flag_duplicates_single_pass
from tillhouse.operators.joins import lookup
from tillhouse.operators.skew import hot_keys_of
from tillhouse.schemas import DIMENSIONS, RECORD_FIELDS
from tillhouse.session import temporary_settings
from tillhouse.sources.exports import read_lines, write_records
from tillhouse.sources.scratch import materialise, scratch_scope
from tillhouse.sources.tables import LayerTables
from tillhouse.sources.warehouse import Transaction, Snapshot

EXCLUDED_SALES = "unload_left_out_sales"

_CURRENT_UNLOAD = "current_unload"

# Under this open-file limit, a task writes both output partitions without a sort. Each writer buffers half a row group.
_CONCURRENT_WRITER_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "parquet.block.size": str(64 << 20),
}


def unload(draft: Transaction, tables: LayerTables) -> None:
    """Write one CSV export per month, replacing any previous unload. `unloaded_folder` returns the output path.

    Exact duplicates are written once. Invalid records and all records of a conflicting invoice are excluded
    and stored in `EXCLUDED_SALES` with a `reason`.
    """
    output_dir = f"unloads/{draft.version}-{uuid.uuid4().hex[:12]}"
    with scratch_scope():
        clean, suspect = _partition_by_validity(
            flag_duplicates_single_pass(
                _to_export_records(tables), "invoice_id", tables.sales
            )
        )
        duplicate_candidates = suspect.filter(isnull("reason")).select(*RECORD_FIELDS)
        invoices = materialise(deduplicate_by_key(duplicate_candidates, "invoice_id"))
        non_conflicting = invoices.filter(~col("is_conflict")).select(*RECORD_FIELDS)
        export_records = clean.select(*RECORD_FIELDS).union(non_conflicting)
        file_name = concat(
            lit("sales-"),
            substring(typed("sale_date").cast("string"), 1, 7),
            lit(".csv"),
        )
        write_records(export_records, file_name, f"{draft.location}/{output_dir}")

        conflicting = lookup(
            duplicate_candidates, invoices.filter("is_conflict"), ["invoice_id"], "semi"
        )
        invalid = suspect.filter(isnotnull("reason")).select(*RECORD_FIELDS, "reason")
        draft.replace(
            EXCLUDED_SALES,
            invalid.union(conflicting.withColumn("reason", lit("conflicting_invoice"))),
        )
    draft.notes[_CURRENT_UNLOAD] = output_dir


def unloaded_folder(snapshot: Snapshot) -> str:
    """Return the output directory of the latest unload, which can be used as input to the load."""
    return f"{snapshot.location}/{snapshot.notes[_CURRENT_UNLOAD]}"


def unloaded_lines(snapshot: Snapshot) -> DataFrame:
    """Read the files of the latest unload and return each invoice with its month and CSV line."""
    lines = read_lines(snapshot.spark, unloaded_folder(snapshot))
    return lines.select(
        "invoice_id", month_start(typed("sale_date")).alias("month_start"), "line_text"
    )


def _partition_by_validity(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split valid records with a unique invoice id from the few others. Both results use partition pruning."""
    is_clean = isnull("reason") & ~col("may_repeat")
    with temporary_settings(records.sparkSession, _CONCURRENT_WRITER_CONF):
        partitioned = materialise(
            records.select(*RECORD_FIELDS, "reason", is_clean.alias("is_plain")),
            by="is_plain",
        )
    return partitioned.filter("is_plain"), partitioned.filter(~col("is_plain"))


def _to_export_records(tables: LayerTables) -> DataFrame:
    """Format each sale as 17 string fields, plus a rejection `reason` that is null for valid records."""
    sales = tables.sales
    hot_keys = hot_keys_of(tables.sales)
    # Join products first: only they can be too large to broadcast, and sales rows are narrowest before any join.
    for dimension in reversed(DIMENSIONS):
        members = tables.dimension(dimension).withColumn(
            f"has_{dimension.name}", lit(True)
        )
        sales = lookup(sales, members, [dimension.id], "left", hot_keys=hot_keys)
    formatted = {
        "branch": col("branch_code"),
        "sale_date": concat_ws(
            "/", *[part("full_date").cast("string") for part in (month, day, year)]
        ),
        "sale_time": when(
            hour_of_day("sale_time").isNotNull(), substring("sale_time", 1, 5)
        ),
    }
    reject_rules = {
        **{
            f"no_{dimension.name}": isnull(f"has_{dimension.name}")
            for dimension in DIMENSIONS
        },
        "missing_field": any_missing(),
        "malformed_field": ~all_well_formed(),
        "line_break": concat(*RECORD_FIELDS).rlike(r"[\r\n]"),
    }
    records = sales.withColumns(
        {
            field: formatted.get(field, col(field)).cast("string")
            for field in RECORD_FIELDS
        }
    )
    return records.select(
        *RECORD_FIELDS, first_matching_label(reject_rules).alias("reason")
    )
