"""Merge-on-read upserts and deletes for warehouse tables, with cost proportional to the size of the change."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillhouse.operators.joins import join, lookup, union_all
from tillhouse.operators.sizes import estimated_bytes
from tillhouse.schemas import Table
from tillhouse.sources.warehouse import Transaction, Snapshot

_COMPACT_AFTER_MERGES = 8
_COMPACT_AT_CHANGE_RATIO = 0.25


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Key comparisons are null-safe.

    Corrections are spread across the table, so copy-on-write would rewrite nearly every file. Instead,
    changes are appended to a change log and applied at read time. The log is compacted into the base table
    only after it reaches a quarter of that table's size, which limits write amplification.
    """

    table: Table
    key: tuple[str, ...]

    def read(self, snapshot: Snapshot, key_filter: Column | bool = True) -> DataFrame:
        """Return the current rows matching a filter on the key columns. The result is empty before the first merge."""
        base = snapshot.read_or_empty(self.table.name, self.table.schema).filter(
            lit(key_filter)
        )
        if self._changes not in snapshot:
            return base
        changes = self._latest(snapshot.read(self._changes).filter(lit(key_filter)))
        return join(base, changes, self.key, "anti", nulls_match=True).unionByName(
            self._alive(changes)
        )

    def rows_for(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in `keys`."""
        base = snapshot.read_or_empty(self.table.name, self.table.schema)
        if self._changes not in snapshot:
            return lookup(base, keys, self.key, "semi", nulls_match=True)
        versions = lookup(
            union_all([base, snapshot.read(self._changes)]),
            keys,
            self.key,
            "semi",
            nulls_match=True,
        )
        return self._alive(self._latest(versions))

    def merge(
        self, draft: Transaction, rows: DataFrame, delete: Column | None = None
    ) -> None:
        """Upsert `rows`, which must be unique by key, and delete the keys for which `delete` is true."""
        change_no = (
            draft.notes[self._changes]["merges"] + 1 if self._changes in draft else 1
        )
        changes = rows.select(
            *[
                col(name).cast(data_type)
                for name, data_type in self.table.types.items()
            ],
            lit(change_no).alias("change_no"),
            lit(False if delete is None else delete).alias("is_deleted"),
        )
        if self.table.name not in draft or not draft.folders(self.table.name):
            draft.replace(self.table.name, self._alive(changes))
            return
        draft.append(self._changes, changes)
        draft.notes[self._changes] = {"key": self.key, "merges": change_no}
        if change_no >= _COMPACT_AFTER_MERGES and self._has_outgrown(draft):
            self.replace(draft, self.read(draft))

    def replace(self, draft: Transaction, rows: DataFrame) -> None:
        """Overwrite the base table with `rows` and drop the change log."""
        draft.replace(
            self.table.name, rows.to(self.table.schema).sortWithinPartitions(*self.key)
        )
        draft.drop(self._changes)

    @property
    def _changes(self) -> str:
        return _changes_table_name(self.table.name)

    def _has_outgrown(self, snapshot: Snapshot) -> bool:
        change_bytes, base_bytes = (
            estimated_bytes(snapshot.read(name))
            for name in (self._changes, self.table.name)
        )
        return change_bytes >= _COMPACT_AT_CHANGE_RATIO * base_bytes

    def _latest(self, versions: DataFrame) -> DataFrame:
        version = struct("change_no", *versions.drop("change_no", *self.key).columns)
        return (
            versions.groupBy(*self.key)
            .agg(F.max(version).alias("latest"))
            .select(*self.key, "latest.*")
        )

    def _alive(self, changes: DataFrame) -> DataFrame:
        return changes.filter(~col("is_deleted").eqNullSafe(True)).select(
            *self.table.columns
        )


@dataclass(frozen=True)
class MergeOnReadTables:
    """A snapshot reader that applies pending changes, so callers need not know which tables are keyed."""

    snapshot: Snapshot

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        base = self.snapshot.read(name)
        if _changes_table_name(name) not in self.snapshot:
            return base
        key = self.snapshot.notes[_changes_table_name(name)]["key"]
        return KeyedTable(Table(name, base.schema), tuple(key)).read(self.snapshot)


def _changes_table_name(name: str) -> str:
    return f"{name}_changes"
