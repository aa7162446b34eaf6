"""Versioned Parquet tables with atomic multi-table commits.

Parquet has no transactions, and a folder cannot be overwritten while it is being read. Every write
therefore goes to a new folder, and a job commits by publishing a small manifest listing each table's folders.
Readers see the latest committed manifest, so a job that fails midway has no visible effect. Files are never
overwritten or deleted, so earlier versions remain readable.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import create_empty_df

SMALL_FOLDER_BYTES = 128 << 20

_VERSIONS_FOLDER = "_versions"


class MissingTableError(LookupError):
    """Raised when a requested table does not exist in the warehouse."""


class Snapshot:
    """The tables of a warehouse at a specific version.

    `notes` holds small JSON metadata values that jobs commit with their tables, such as progress markers.
    """

    def __init__(
        self, spark: SparkSession, location: str, version: int, manifest: dict
    ):
        self.spark = spark
        self.location = location
        self.version = version
        self.notes: dict = manifest["notes"]
        self._tables: dict[str, dict] = manifest["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the folders containing the table's Parquet files, for tools that read them directly."""
        return [f"{self.location}/{folder}" for folder in self._entry(name)["folders"]]

    def schema(self, name: str) -> StructType:
        """Return the table's schema."""
        return StructType.fromJson(self._entry(name)["schema"])

    def read(self, name: str) -> DataFrame:
        """Read a table, raising MissingTableError if it does not exist."""
        folders = self.folders(name)
        schema = self.schema(name)
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_empty_df(self.spark, schema)
        )

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame with the given schema if it does not exist."""
        return self.read(name) if name in self else create_empty_df(self.spark, schema)

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise MissingTableError(
                f"the warehouse at {self.location} has no table {name}"
            )
        return self._tables[name]


class Transaction(Snapshot):
    """The next version of a warehouse. It reads its own writes, which other readers cannot see until commit.

    Writes return a DataFrame backed by the written files, so downstream steps avoid recomputing the rows.
    """

    def __init__(
        self, spark: SparkSession, location: str, version: int, manifest: dict
    ):
        super().__init__(spark, location, version, manifest)
        self._published = dict(self._tables)
        self._held: dict[str, dict] = manifest["held"]

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table, replacing any existing table with that name."""
        self._point(name, schema, [])

    def drop(self, name: str) -> None:
        """Remove the table from the manifest if it exists, without deleting its files."""
        self._tables.pop(name, None)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`."""
        folder, written_df = self._write(name, rows)
        self._point(name, rows.schema, [folder])
        return written_df

    def replace_labelled(
        self, name: str, rows: DataFrame, label_col: str, left_out: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows`, partitioned by the low-cardinality column `label_col`.

        That column and any rows labelled `left_out` appear only in the returned DataFrame, not in the table.
        """
        self.drop(name)
        written_df = self.replace_partitions(name, rows, label_col)
        if left_out is not None:
            folders = [
                folder
                for folder in self._entry(name)["folders"]
                if not folder.endswith(f"/{label_col}={left_out}")
            ]
            self._point(name, self.schema(name), folders)
        return written_df

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if it does not exist."""
        existing_folders = self._folders_to_extend(name, rows.schema)
        folder, written_df = self._write(name, rows)
        self._point(name, rows.schema, [*existing_folders, folder])
        return written_df

    def replace_partitions(self, name: str, rows: DataFrame, by: str) -> DataFrame:
        """Partition `rows` on the column `by` and replace only those partitions (dynamic partition overwrite)."""
        schema = rows.drop(by).schema
        partitions = {
            folder.rpartition("/")[2]: folder
            for folder in self._folders_to_extend(name, schema)
        }
        folder, written_df = self._write(name, rows, by)
        partitions |= self._partitions(folder, by)
        self._point(
            name,
            schema,
            [partitions[partition_name] for partition_name in sorted(partitions)],
        )
        return written_df

    def route(
        self, rows: DataFrame, by: str, tables_by_value: Mapping[str, str]
    ) -> None:
        """Overwrite several tables in one pass. `tables_by_value` maps each value of the column `by` to a table."""
        folder, _ = self._write(next(iter(tables_by_value.values())), rows, by)
        partitions = self._partitions(folder, by)
        schema = rows.drop(by).schema
        for value, name in tables_by_value.items():
            subfolder = partitions.get(f"{by}={value}")
            self._point(name, schema, [subfolder] if subfolder else [])

    def compact(self, threshold_bytes: int = SMALL_FOLDER_BYTES) -> None:
        """Compact the small folders left by repeated appends into one per table. Partition folders are skipped."""
        for name in self.table_names:
            paths = dict(zip(self._entry(name)["folders"], self.folders(name)))
            unpartitioned = (
                folder for folder in paths if folder == _get_write_root(folder)
            )
            small_folders = [
                folder
                for folder in unpartitioned
                if Folder(self.spark, paths[folder]).size() < threshold_bytes
            ]
            if len(small_folders) > 1:
                df = self.spark.read.schema(self.schema(name)).parquet(
                    *[paths.pop(folder) for folder in small_folders]
                )
                self._point(name, df.schema, list(paths))
                self.append(name, df)

    def hold_back(self, *tables_to_publish: str) -> None:
        """Defer changes to all but `tables_to_publish`, hiding them until a later transaction calls `take_up`."""
        self._held = {
            name: table
            for name, table in self._tables.items()
            if name not in tables_to_publish and table != self._published.get(name)
        }
        self._tables = self._published | {
            name: self._tables[name] for name in tables_to_publish if name in self
        }

    def take_up(self) -> None:
        """Apply the changes deferred by the last `hold_back` call to this transaction."""
        self._tables |= self._held
        self._held = {}

    def to_json(self) -> str:
        """Serialise this version's manifest to JSON."""
        return json.dumps(
            {"tables": self._tables, "held": self._held, "notes": self.notes}
        )

    def _write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> tuple[str, DataFrame]:
        folder = f"{name}/v{self.version}-{uuid.uuid4().hex[:12]}"
        location = f"{self.location}/{folder}"
        rows.write.parquet(location, partitionBy=partition_by)
        return folder, self.spark.read.schema(rows.schema).parquet(location)

    def _partitions(self, folder: str, by: str) -> dict[str, str]:
        partition_names = Folder(self.spark, f"{self.location}/{folder}").names(
            f"{by}=*"
        )
        return {name: f"{folder}/{name}" for name in partition_names}

    def _folders_to_extend(self, name: str, schema: StructType) -> list[str]:
        if name not in self:
            return []
        existing_schema = self.schema(name).simpleString()
        if existing_schema != schema.simpleString():
            raise ValueError(
                f"{name} holds {existing_schema}, but the new rows are {schema.simpleString()}"
            )
        return self._entry(name)["folders"]

    def _point(self, name: str, schema: StructType, folders: list[str]) -> None:
        self._tables[name] = {"schema": schema.jsonValue(), "folders": folders}


class Warehouse:
    """A set of versioned tables under one location. Supports concurrent readers and one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._versions = Folder(spark, f"{self.location}/{_VERSIONS_FOLDER}")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a consistent snapshot of all tables at `version`, which defaults to the latest."""
        version = self._latest_version() if version is None else version
        return Snapshot(self.spark, self.location, version, self._contents(version))

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    @contextmanager
    def draft(self) -> Iterator[Transaction]:
        """Open a transaction and commit all its writes if the block exits without an error.

        Raises FileExistsError and commits nothing if another writer has committed in the meantime.
        """
        latest_version = self._latest_version()
        txn = Transaction(
            self.spark,
            self.location,
            latest_version + 1,
            self._contents(latest_version),
        )
        yield txn
        temp_file = f"{uuid.uuid4().hex}.draft"
        self._versions.write_text(temp_file, txn.to_json())
        self._versions.move(
            temp_file, f"{self._versions.location}/{_version_file(txn.version)}"
        )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List the folders not referenced by the last `keep_versions` versions, for a retention policy to delete.

        Folders written by a running job or an unfinished rebuild are treated as in use.
        """
        if keep_versions < 1:
            raise ValueError("the latest version must be kept")
        latest_version = self._latest_version()
        referenced_folders = {
            _get_write_root(folder)
            for manifest in map(
                self._contents, range(latest_version, 0, -1)[:keep_versions]
            )
            for table in (*manifest["tables"].values(), *manifest["held"].values())
            for folder in table["folders"]
        }
        candidate_folders = {
            f"{table}/{name}"
            for table in Folder(self.spark, self.location).names()
            for name in Folder(self.spark, f"{self.location}/{table}").names(
                "v[0-9]*-*"
            )
            if int(name[1:].partition("-")[0]) <= latest_version
        }
        return [
            f"{self.location}/{folder}"
            for folder in sorted(candidate_folders - referenced_folders)
        ]

    def _latest_version(self) -> int:
        latest_file = self._versions.last_name("*.json")
        return int(latest_file.removesuffix(".json")) if latest_file else 0

    def _contents(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "held": {}, "notes": {}}
        return json.loads(self._versions.read_text(_version_file(version)))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch space."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def _version_file(version: int) -> str:
    return f"{version:012d}.json"


def _get_write_root(folder: str) -> str:
    """Return the root folder of the write that produced `folder`, stripping any partition subfolder."""
    return "/".join(folder.split("/")[:2])
