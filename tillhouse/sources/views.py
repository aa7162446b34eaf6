"""Spark catalog views that let reporting tools query warehouse tables by name."""

from collections.abc import Callable, Iterable

from tillhouse.sources.warehouse import Snapshot


def create_views(snapshot: Snapshot, database: str, table_names: Iterable[str]) -> None:
    """Create or replace a view in `database` for each table. Views are pinned to this snapshot until recreated."""
    for name in table_names:
        snapshot.spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(name)} AS {_build_scan_sql(snapshot, name)}"
        )


def create_derived_view(
    snapshot: Snapshot, database: str, name: str, build_sql: Callable[[str], str]
) -> None:
    """Create or replace a view over other views. `build_sql` takes the quoted database name and returns the query."""
    snapshot.spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(name)} AS {build_sql(_quote_identifier(database))}"
    )


def _build_scan_sql(snapshot: Snapshot, name: str) -> str:
    schema = snapshot.schema(name)
    typed_nulls = ", ".join(
        f"CAST(NULL AS {c.dataType.simpleString()}) AS {_quote_identifier(c.name)}"
        for c in schema
    )
    columns = ", ".join(map(_quote_identifier, schema.names))
    scans = [
        f"SELECT {columns} FROM parquet.{_quote_identifier(folder)}"
        for folder in snapshot.folders(name)
    ]
    return " UNION ALL ".join(scans) or f"SELECT {typed_nulls} LIMIT 0"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
