"""Read and write the stores' CSV exports.

An export is a file with a header line, whose content is ignored, followed by one 17-field record per line.
Its name is its path relative to the exports folder. A large export may instead be a partition folder
`export=<URL-encoded name>` of such files. If the name is too long for that, the partition value is
`~<SHA-256 of the name>`, and a sidecar folder with the same value plus `.name` stores the name as its only line.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from fnmatch import fnmatch

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    inline,
    length,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    sha2,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.literals import collection_literal
from tillhouse.operators.joins import lookup, union_all
from tillhouse.schemas import RECORD_FIELDS
from tillhouse.session import get_shuffle_partitions, temporary_settings
from tillhouse.sources.files import Folder
from tillhouse.sources.inbox import build_inbox_reader
from tillhouse.sources.scratch import materialise

LINES_PER_PART = 100_000

_EXPORT = "export"
_NAME_SUFFIX = ".name"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_BLANK_PATTERN = r"\A[\x00-\x20]+\z"
_CSV_FIELD_PATTERN = r',((?:"[^"]*+")++(?=,|\z)|[^,]*+)'
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A partitioned write escapes the value again, and the result must fit the 255-byte folder name limit.
_MAX_PARTITION_VALUE_LENGTH = 140

# Hidden marker files and folders created by writers. These are not exports.
_MARKER_FILE_PATTERNS = (
    "_SUCCESS",
    "_temporary",
    "_spark_metadata",
    "_started_*",
    "_committed_*",
    ".*.crc",
    ".DS_Store",
)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per record, with `file_name`, the 17 raw string fields, `wide_line` and `is_record` set to true.

    `wide_line` holds the whole line if it has more than 17 fields, and is null otherwise. Spark skips files
    whose names start with `_` or `.`, so each such export yields one row with `is_hidden` true and `is_record` false.
    """
    return _completed(_load_records(spark.read, Folder(spark, folder)), folder)


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records plus one row per file with `is_record` false, so files with no records are included."""
    root = Folder(spark, folder)
    return _completed(
        union_all([_load_records(spark.read, root), _files(spark.read, root)]), folder
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per record, with the raw `line_text`, the 17 fields and `wide_line`."""
    return _lines(spark.read, folder).transform(_parse_csv_fields)


@dataclass(frozen=True)
class ExportStream:
    """A stream of export rows from a folder. Each micro-batch reads all available files, so no export is split."""

    rows: DataFrame
    folder: str

    def completed(self, batch: DataFrame) -> DataFrame:
        """Resolve hashed names and add hidden exports, so the micro-batch matches the output of `read_exports`."""
        return _completed(batch, self.folder)


def stream_exports(spark: SparkSession, folder: str) -> ExportStream:
    """Read an exports folder as a stream."""
    root = Folder(spark, folder)
    return ExportStream(
        union_all(
            [
                _load_records(build_inbox_reader(spark), root),
                _files(build_inbox_reader(spark), root),
            ]
        ),
        folder,
    )


def hash_export_listing(spark: SparkSession, folder: str) -> str:
    """Return a fingerprint that changes when an export is added, removed or rewritten."""
    with export_scan_settings(spark):
        listing_hash = _load_binary_files(spark.read, folder).agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        )
        return " ".join(
            [
                str(listing_hash.first()[0]),
                *_list_skipped_entries(Folder(spark, folder)),
            ]
        )


def hash_export_name(name: str | Column) -> Column:
    """Return the hashed partition value for an export name that is too long for a folder name."""
    return concat(lit("~"), sha2(name, 256))


def export_scan_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits listing tasks and balances scan tasks for many small exports.

    Opening a file is cheap compared with validating its records. Spark's default open cost assumes the opposite,
    so each task gets a similar number of files and the largest files end up in a single task.
    """
    settings = {
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        ),
    }
    return temporary_settings(spark, settings)


def restore_exports(
    lines: DataFrame,
    folder: str,
    by: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Rebuild exports in a new folder from archived lines (`file_name`, `line_no`, `line_text`).

    Chunks of `lines_per_part` lines are assigned to tasks round-robin, so a large export is written in
    parallel, with each task producing one file with a standard header. `by` lists additional columns to
    partition the output by.
    """
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    partition_id = pmod(
        F.hash("file_name") + floor(col("line_no") / lines_per_part), num_partitions
    )
    assigned_lines = lines.withColumn("task", partition_id.cast("int"))
    encoded_name = replace(url_encode("file_name"), lit("*"), lit("%2A"))
    is_too_long = length(encoded_name) > _MAX_PARTITION_VALUE_LENGTH
    header = struct(
        lit(",".join(RECORD_FIELDS)).alias("line_text"), lit("").alias("suffix")
    )
    sidecar_line = struct(
        encoded_name.alias("line_text"), lit(_NAME_SUFFIX).alias("suffix")
    )
    first_lines = inline(
        when(is_too_long, array(header, sidecar_line)).otherwise(array(header))
    )
    headers = (
        assigned_lines.select(*by, "file_name", "task")
        .distinct()
        .select("*", first_lines)
    )
    # CSV readers skip whitespace-only lines, so quote them to preserve them as single-field records.
    text = col("line_text")
    is_blank = (text < "!") & text.rlike(_BLANK_PATTERN)
    records = assigned_lines.filter(col("line_no") != 1).withColumn(
        "line_text", when(is_blank, concat(lit('"'), text, lit('"'))).otherwise(text)
    )
    sorted_lines = (
        union_all([records, headers])
        .repartitionById(num_partitions, "task")
        .withColumn(
            _EXPORT,
            concat_ws(
                "",
                when(is_too_long, hash_export_name("file_name")).otherwise(
                    encoded_name
                ),
                "suffix",
            ),
        )
        .sortWithinPartitions(*by, _EXPORT, asc_nulls_first("line_no"))
        .select(*by, _EXPORT, "line_text")
    )
    # Every file must start with its header, so the writer must not re-sort the lines or split a file.
    with temporary_settings(
        lines.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "0"}
    ):
        sorted_lines.write.option("maxRecordsPerFile", 0).partitionBy(
            *by, _EXPORT
        ).text(folder)


def write_records(records: DataFrame, export_name: Column, folder: str) -> None:
    """Write records to a new folder, partitioned by a URL-safe `export_name`. Records must not contain line breaks."""
    rebalanced = records.select(*RECORD_FIELDS, export_name.alias(_EXPORT)).hint(
        "rebalance", _EXPORT
    )
    # Preserve whitespace and quote only fields containing a comma or quote. No field can start with a newline,
    # so using it as the comment character never triggers quoting.
    options = dict(
        escape='"',
        comment="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    rebalanced.write.options(header=True, lineSep="\n", **options).partitionBy(
        _EXPORT
    ).csv(folder)


def _lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    # Only the CSV source can skip headers. Lines never contain a carriage return, so this delimiter keeps them whole.
    options = dict(
        header=True, sep="\r", quote="\r", escape="\r", recursiveFileLookup=True
    )
    return reader.schema("line_text string").csv(folder, **options)


def _load_records(
    reader: DataFrameReader | DataStreamReader, root: Folder
) -> DataFrame:
    flags = lit(True).alias("is_record"), lit(False).alias("is_hidden")
    lines = _lines(reader, root.location).select(_export_name(root), "line_text")
    return _parse_csv_fields(lines).drop("line_text").select("*", *flags)


def _parse_csv_fields(lines: DataFrame) -> DataFrame:
    """Add the 17 fields and `wide_line`. Spark's CSV parser would fail the job on a line exceeding its column limit."""
    text = col("line_text")
    num_fields = len(RECORD_FIELDS)
    tokens = regexp_extract_all(concat(lit(","), text), lit(_CSV_FIELD_PATTERN))
    values = when(text.contains('"'), transform(tokens, _unquote)).otherwise(
        split(text, ",", num_fields + 1)
    )
    # The explode ensures each line is parsed once, rather than again for every filter on a field.
    parsed = lines.select("*", explode(array(values)).alias("fields"))
    field_exprs = [
        f"get(fields, {index}) AS {field}" for index, field in enumerate(RECORD_FIELDS)
    ]
    return parsed.selectExpr(
        *lines.columns,
        *field_exprs,
        f"if(size(fields) > {num_fields}, line_text, NULL) AS wide_line",
    )


def _unquote(token: Column) -> Column:
    unquoted = replace(substring(token, 2, length(token) - 2), lit('""'), lit('"'))
    return when(token.like('"%"'), unquoted).otherwise(token)


def _load_binary_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    return (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(folder)
    )


def _files(reader: DataFrameReader | DataStreamReader, root: Folder) -> DataFrame:
    return _load_binary_files(reader, root.location).select(
        _export_name(root), lit(False).alias("is_record")
    )


def _export_name(root: Folder) -> Column:
    """Derive the export name, or its hash for a long name, from the row's source file path."""
    # File paths are URI-encoded, and partitioned writes add another level of escaping to folder names.
    path = col("_metadata.file_path")
    prefix = f"{root.uri()}/"
    parent = substring_index(substring_index(path, "/", -2), "/", 1)
    partition_value = replace(
        substring_index(parent, "=", -1), lit(_HIVE_DEFAULT_PARTITION)
    )
    encoded_name = replace(partition_value, lit("%2525"), lit("%"))
    relative_path = when(path.startswith(prefix), substr(path, lit(len(prefix) + 1)))
    name = (
        when(
            parent.startswith(f"{_EXPORT}=~"), substring_index(partition_value, ".", 1)
        )
        .when(parent.startswith(f"{_EXPORT}="), encoded_name)
        .otherwise(
            replace(
                coalesce(relative_path, "_metadata.file_name"), lit("+"), lit("%2B")
            )
        )
    )
    return url_decode(name).alias("file_name")


def _list_skipped_entries(root: Folder) -> list[str]:
    """List hidden exports and the sidecar folders that store long export names."""
    entries = root.find(f"{{[_.]*,{_EXPORT}=~*{_NAME_SUFFIX}}}")

    def is_export_or_sidecar(path: str) -> bool:
        *folders, name = path.split("/")
        is_marker = any(
            fnmatch(part, pattern)
            for part in (*folders, name)
            for pattern in _MARKER_FILE_PATTERNS
        )
        return not is_marker and not fnmatch(name, "_*=*")

    return list(filter(is_export_or_sidecar, entries))


def _completed(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    entries = _list_skipped_entries(Folder(spark, folder))
    sidecar_folders = [
        path for path in entries if fnmatch(path, f"*{_EXPORT}=~*{_NAME_SUFFIX}")
    ]
    if sidecar_folders:
        encoded_names = spark.read.text(
            [f"{folder}/{path}" for path in sidecar_folders]
        )
        names = encoded_names.select(url_decode("value").alias("name"))
        names_by_hash = materialise(
            names.select(hash_export_name("name").alias("file_name"), "name").distinct()
        )
        joined = lookup(df, names_by_hash, ["file_name"], "left")
        df = joined.withColumn("file_name", coalesce("name", "file_name")).drop("name")
    if hidden_paths := sorted({*entries} - {*sidecar_folders}):
        hidden_exports = spark.range(1).select(
            explode(collection_literal(hidden_paths, "array<string>")).alias(
                "file_name"
            )
        )
        df = union_all(
            [
                df,
                hidden_exports.withColumns(
                    {"is_record": lit(False), "is_hidden": lit(True)}
                ),
            ]
        )
    return df
