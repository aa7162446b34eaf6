"""Helpers for running vectorised NumPy and Arrow code in Spark tasks, on size-bounded blocks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import lengths_to_offsets, iter_chunks, run_offsets
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.files import TemporaryFolder
from tillhouse.sources.scratch import get_checkpoint_folder

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Intermediate arrays use tens of times the block size in memory. A text over this limit gets its own block.
BLOCK_BYTES = 1 << 19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def utf8(column: str = "text") -> Column:
    """Convert a text column to UTF-8 bytes, treating null as empty and replacing invalid bytes with U+FFFD."""
    return (
        coalesce(make_valid_utf8(col(column).cast("string")), lit(""))
        .cast("binary")
        .alias(column)
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with existing columns, regardless of their case."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any columns with the same names."""
    name = unique_column_name(rows, "record")
    df = rows.withColumn(name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def annotate(
    rows: DataFrame,
    inputs: Sequence[Column],
    work: Callable[..., Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `work` to blocks of `inputs`. No other column leaves the JVM.

    The first input must be binary; its value sizes determine the block boundaries.
    """
    prepare_session(rows.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _with_memory_release(batches):
            for block in blocks(batch.field(0), block_bytes):
                yield _record_batch(
                    work(*batch[block].flatten()), arrow_schema
                ).to_struct_array()

    # Mark the UDF non-deterministic so Spark does not re-evaluate it for each filter on its result.
    return with_struct_fields(
        rows, arrow_udf(compute, schema).asNondeterministic()(struct(*inputs))
    )


def map_blocks(
    rows: DataFrame,
    sizing_column: str,
    work: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `work` to each block of rows. The value sizes in `sizing_column` determine the block boundaries."""
    prepare_session(rows.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _with_memory_release(batches):
            for block in blocks(batch[sizing_column]):
                yield from (
                    _record_batch(columns, arrow_schema)
                    for columns in work(batch[block])
                )

    return rows.mapInArrow(process_blocks, schema)


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    work: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `work` to rows grouped by an integer key. The caller must ensure that no group is large.

    Groups are usually tiny, so `work` receives a batch of many complete groups along with their offsets.
    """
    prepare_session(rows.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _iter_complete_groups(_with_memory_release(batches), key):
            yield from (
                _record_batch(columns, arrow_schema) for columns in work(batch, offsets)
            )

    partitioned_df = rows.repartition(get_shuffle_partitions(rows.sparkSession), *key)
    return partitioned_df.sortWithinPartitions(*key).mapInArrow(process_groups, schema)


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return row slices that split a binary or numeric list column into blocks of about `block_bytes`."""
    is_list = pa.types.is_list(column.type)
    sizes = (
        pc.multiply(pc.list_value_length(column), 8)
        if is_list
        else pc.binary_length(column)
    )
    return iter_chunks(lengths_to_offsets(sizes.fill_null(0).to_numpy()), block_bytes)


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size, unless it is already configured."""
    _ship_package(spark.sparkContext)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


@cache
def _ship_package(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return  # Imported from an archive that --py-files has already distributed.
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark), "code")
    folder.write_bytes(f"{package_dir.name}.zip", buffer.getvalue())
    context.addPyFile(f"{folder.location}/{package_dir.name}.zip")


def _with_memory_release(batches: Iterator) -> Iterator:
    """Release unused memory after each batch. Arrow's pool would otherwise retain it, even in idle workers."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    pending_group = None
    for batch in batches:
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        offsets = run_offsets(*[batch[column].to_numpy() for column in key])[:-1]
        if len(offsets) > 1:
            yield batch[: offsets[-1]], offsets
        pending_group = batch[offsets[-1] :]
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )
