"""Readers for query input tables, stored in either a warehouse or a folder of Parquet extracts."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import lookup
from tillhouse.schemas import (
    EXPORT_LINES,
    MARK_SELECTIONS,
    NORMALISED,
    SALES_RAW,
    STAGING_EXTRACT,
    STAR,
    TILL_BACKLOG,
    TILL_FEED,
)
from tillhouse.sources.exports import restore_exports
from tillhouse.sources.scratch import create_scratch_folder, scratch_scope
from tillhouse.sources.tables import LayerTables, TableSource
from tillhouse.sources.warehouse import Warehouse

_INPUTS = (EXPORT_LINES, SALES_RAW, TILL_FEED, TILL_BACKLOG, MARK_SELECTIONS)
EXTRACT_TABLES = {
    table.name: table
    for table in (*_INPUTS, STAGING_EXTRACT, *NORMALISED.tables, *STAR.tables)
}


@dataclass(frozen=True)
class ExtractSource:
    """A table source backed by a folder with one `<table>.parquet` file or subfolder per table."""

    spark: SparkSession
    location: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema to avoid a schema inference job."""
        return self.spark.read.schema(EXTRACT_TABLES[name].schema).parquet(
            f"{self.location}/{name}.parquet"
        )


def open_tables(spark: SparkSession, location: str) -> TableSource:
    """Return the latest snapshot if `location` is a warehouse, otherwise a source for its Parquet extracts."""
    snapshot = Warehouse(spark, location).snapshot()
    return snapshot if snapshot.version else ExtractSource(spark, str(location))


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the named table from `location`."""
    return open_tables(spark, location).read(name)


def read_normalised(spark: SparkSession, location: str) -> LayerTables:
    """Return the normalised layer at `location`. Its `source` reads other tables as of the same point in time."""
    return LayerTables(open_tables(spark, location), NORMALISED)


@contextmanager
def restored_exports(
    spark: SparkSession, location: str, without: DataFrame | None = None
) -> Iterator[str]:
    """Restore the export lines archived at `location` to CSV files and yield their scratch folder.

    Exports whose `file_name` appears in `without` are excluded. The folder is deleted when the block exits.
    """
    lines_df = read_table(spark, location, EXPORT_LINES.name)
    with scratch_scope():
        folder = f"{create_scratch_folder(spark, 'exports')}/files"
        restore_exports(
            (
                lines_df
                if without is None
                else lookup(lines_df, without, ["file_name"], "anti")
            ),
            folder,
        )
        yield folder
