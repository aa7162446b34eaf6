"""Strict load of CSV exports into staging, accepting or rejecting each file as a whole.

Records with a missing field are dropped. A file is invalid (status `unsound`) if it has a line with too many fields,
a complete record with a malformed field, a duplicate invoice, or a name that Spark treats as hidden. A valid file is
still rejected (status `repeat`) if it shares an invoice with an earlier valid file, which indicates a resent export.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    row_number,
    when,
)

from tillhouse.functions.amounts import coalesce_zero
from tillhouse.functions.conditions import (
    any_of,
    first_matching_label,
    concat_matching_labels,
)
from tillhouse.functions.records import (
    all_well_formed,
    any_missing,
    staging_columns,
    unless_missing,
)
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.parallel import run_concurrently
from tillhouse.operators.sizes import materialise_unless_small
from tillhouse.operators.slots import sort_by_slot
from tillhouse.schemas import LAYER_TABLES, RECORD_FIELDS, STAGING
from tillhouse.sources.exports import read_exports, read_records, export_scan_settings
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import Transaction, Warehouse

FILE_REPORT = "file_report"
FILE_STATUSES = "file_verdicts"
HIDDEN_EXPORTS = "hidden_exports"
LANDED_RECORDS = "landed_records"
REJECTED_FILES = "refused_files"
LOADED_INVOICES = "taken_invoices"
WIDE_LINES = "wide_lines"

HIDDEN_NAME = "hidden_name"

# Maps each file validation error to the column that counts its occurrences.
_ERROR_COUNT_COLUMNS = {
    "too_many_fields": "wide_count",
    "malformed_field": "malformed_count",
    "invoice_twice": "repeated_invoices",
    HIDDEN_NAME: "hidden_count",
}
_RECORD_COUNT_COLUMNS = (
    "record_count",
    "wide_count",
    "incomplete_count",
    "malformed_count",
)
_ALL_COUNT_COLUMNS = (*_RECORD_COUNT_COLUMNS, "hidden_count")


class ExportsRejectedError(ConstraintViolation):
    """Raised when an all-or-nothing load rejects files. `verdicts` lists the files and their rejection reasons."""

    def __init__(self, rejected_files: DataFrame):
        super().__init__({"every export loads": rejected_files.count()})
        self.verdicts = rejected_files


def reset_layers(draft: Transaction) -> None:
    """Create empty staging, normalised and star tables, replacing any existing ones."""
    for table in LAYER_TABLES:
        draft.create(table.name, table.schema)


def load_exports(draft: Transaction, folder: str, all_or_nothing: bool = False) -> None:
    """Overwrite staging with the exports in `folder`, and store the status and reason for each file with records.

    With `all_or_nothing`, any rejected file raises ExportsRejectedError instead.
    """
    with export_scan_settings(draft.spark):
        records = read_records(draft.spark, folder)
        invoice_counts = count_invoice_records(records, only_repeated=all_or_nothing)
        file_statuses = draft.replace(FILE_STATUSES, judge_files(invoice_counts))
        rejected_files = file_statuses.filter(col("status") != "loaded")
        if all_or_nothing and not rejected_files.isEmpty():
            raise ExportsRejectedError(rejected_files)
        write_staging = partial(
            draft.replace, STAGING.name, staged_rows(records, file_statuses)
        )
        if all_or_nothing:
            # No file was rejected, so staging contains every invoice id that needs to be recorded.
            _write_loaded_invoices(draft, write_staging())
        else:
            valid_invoices = exclude_rejected_files(
                invoice_counts, file_statuses.filter(col("status") == "unsound")
            )
            run_concurrently(
                draft.spark,
                [write_staging, partial(_write_loaded_invoices, draft, valid_invoices)],
            )


@contextmanager
def refusals_on_record(warehouse: Warehouse) -> Iterator[None]:
    """If the block raises ExportsRejectedError, commit only the rejected files and their reasons, then re-raise."""
    try:
        yield
    except ExportsRejectedError as error:
        with warehouse.draft() as draft:
            draft.replace(REJECTED_FILES, error.verdicts)
        raise


def land_exports(draft: Transaction, folder: str) -> None:
    """Store the exports as untyped records with their source file name, using null for missing values.

    Lines with too many fields and the names of hidden exports are written to separate tables.
    """
    kind = first_matching_label(
        {"hidden": col("is_hidden"), "wide": isnotnull("wide_line")}, "record"
    )
    with export_scan_settings(draft.spark):
        records = read_records(draft.spark, folder).select(
            "file_name",
            *map(unless_missing, RECORD_FIELDS),
            "wide_line",
            kind.alias("kind"),
        )
        draft.route(
            records,
            "kind",
            {"record": LANDED_RECORDS, "wide": WIDE_LINES, "hidden": HIDDEN_EXPORTS},
        )


def inspect_exports(draft: Transaction, folder: str) -> None:
    """Write a per-file report counting errors and invoices shared with other files, without loading any data."""
    with export_scan_settings(draft.spark):
        invoice_counts = count_invoice_records(read_exports(draft.spark, folder))
    # Each invoice has at most one row per file, which bounds the window partition size.
    file_count = count("*").over(Window.partitionBy("invoice_id"))
    shared_counts = (
        invoice_counts.filter(isnotnull("invoice_id"))
        .select("file_name", file_count.alias("files"))
        .groupBy("file_name")
        .agg(count_if(col("files") > 1).alias("shared_invoices"))
    )
    report = (
        _file_stats(invoice_counts)
        .join(shared_counts, "file_name", "left")
        .withColumn("shared_invoices", coalesce_zero("shared_invoices"))
        .select(
            "file_name",
            *_RECORD_COUNT_COLUMNS,
            "repeated_invoices",
            "shared_invoices",
            "is_sound",
        )
    )
    draft.replace(FILE_REPORT, report)


def count_invoice_records(exports: DataFrame, only_repeated: bool = False) -> DataFrame:
    """Count records per file and invoice, grouping each file's incomplete records under a null `invoice_id`.

    All file statuses derive from this narrow table, so it is materialised and the files are validated only once.
    Ids that are unique across all files are needed only to detect duplicates from earlier loads. With
    `only_repeated` they are also grouped under the null id, which usually leaves little more than one row per file.
    """
    flagged = exports.withColumn("is_complete", is_complete()).select(
        "file_name",
        "is_record",
        "is_hidden",
        when(col("is_complete"), col("invoice_id")).alias("invoice_id"),
        isnotnull("wide_line").alias("is_wide"),
        (col("is_complete") & ~all_well_formed()).alias("is_malformed"),
    )
    invoice_counts = flagged.groupBy("file_name", "invoice_id").agg(
        count_if("is_record").alias("record_count"),
        count_if("is_wide").alias("wide_count"),
        count_if(col("is_record") & ~col("is_wide") & isnull("invoice_id")).alias(
            "incomplete_count"
        ),
        count_if("is_malformed").alias("malformed_count"),
        count_if("is_hidden").alias("hidden_count"),
    )
    return materialise(
        _collapse_unique_invoices(invoice_counts) if only_repeated else invoice_counts
    )


def judge_files(
    tallies: DataFrame, taken_invoices: DataFrame | None = None
) -> DataFrame:
    """Return each file's `status` (`loaded`, `repeat` or `unsound`), rejection `reason` and counts.

    File name order is treated as arrival order. `taken_invoices` contains ids from valid files in earlier loads.
    """
    file_stats = materialise_unless_small(_file_stats(tallies))
    valid_invoices = exclude_rejected_files(
        tallies, file_stats.filter(~col("is_sound"))
    ).filter(isnotnull("invoice_id"))
    occurrences = valid_invoices.select("invoice_id", "file_name")
    if taken_invoices is not None:
        occurrences = union_all([occurrences, taken_invoices.select("invoice_id")])
    arrival_window = Window.partitionBy("invoice_id").orderBy(
        asc_nulls_first("file_name")
    )
    duplicate_files = (
        occurrences.select(
            "file_name", (row_number().over(arrival_window) > 1).alias("is_repeat")
        )
        .filter("is_repeat")
        .distinct()
    )
    status = first_matching_label(
        {"unsound": ~col("is_sound"), "repeat": col("is_repeat")}, "loaded"
    )
    reasons = concat_matching_labels(
        {**_error_conditions(), "invoice_in_earlier_file": col("is_repeat")}
    )
    return file_stats.join(duplicate_files, "file_name", "left").select(
        "file_name",
        status.alias("status"),
        nullif(reasons, lit("")).alias("reason"),
        *_RECORD_COUNT_COLUMNS,
        "repeated_invoices",
    )


def staged_rows(
    exports: DataFrame, file_statuses: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return complete records from loaded files, cast to the staging schema and preceded by `extra_columns`."""
    loaded = exclude_rejected_files(
        exports.filter(is_complete()), file_statuses.filter(col("status") != "loaded")
    )
    return loaded.select(*extra_columns, *staging_columns())


def exclude_rejected_files(rows: DataFrame, refused: DataFrame) -> DataFrame:
    """Drop rows from rejected files with an anti join. Few files are rejected, so their names can usually be broadcast."""
    return lookup(
        rows,
        materialise_unless_small(refused.select("file_name")),
        ["file_name"],
        "anti",
    )


def is_complete() -> Column:
    """Build a predicate for records that have exactly 17 fields and no missing values."""
    return isnull("wide_line") & ~any_missing()


def _write_loaded_invoices(draft: Transaction, invoices: DataFrame) -> None:
    draft.replace(
        LOADED_INVOICES,
        sort_by_slot(invoices.select("invoice_id").dropna(), "invoice_id"),
    )


def _collapse_unique_invoices(tallies: DataFrame) -> DataFrame:
    # Each invoice has at most one row per file, which bounds the window partition size.
    is_duplicate = F.sum("record_count").over(Window.partitionBy("invoice_id")) > 1
    # A null key would make Spark's aggregate fill a second hash map. Use "" instead: no complete record has an empty id.
    return (
        tallies.withColumn(
            "invoice_id", coalesce(when(is_duplicate, col("invoice_id")), lit(""))
        )
        .groupBy("file_name", "invoice_id")
        .agg(*[F.sum(column).alias(column) for column in _ALL_COUNT_COLUMNS])
        .withColumn("invoice_id", nullif("invoice_id", lit("")))
    )


def _error_conditions() -> dict[str, Column]:
    return {error: col(column) > 0 for error, column in _ERROR_COUNT_COLUMNS.items()}


def _file_stats(tallies: DataFrame) -> DataFrame:
    stats = tallies.groupBy("file_name").agg(
        *[F.sum(column).alias(column) for column in _ALL_COUNT_COLUMNS],
        count_if(isnotnull("invoice_id") & (col("record_count") > 1)).alias(
            "repeated_invoices"
        ),
    )
    return stats.withColumn("is_sound", ~any_of(_error_conditions().values()))
