"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.sources.inputs import EXTRACT_TABLES
from tillhouse.statements import statement


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet extracts in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in EXTRACT_TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, statement_name: str) -> list[tuple]:
    """Run one of the library's SQL statements in DuckDB and return the rows as tuples."""
    return list(zip(*run_sql(data_dir, statement(statement_name)).to_pydict().values()))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that rows match in any order. Only floats get a tolerance."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field, actual_col, expected_col in zip(
        actual.schema, actual.columns, expected.columns
    ):
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i in range(len(actual_col))
                if actual_col[i].as_py() != expected_col[i].as_py()
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    schema = pa.schema(
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    )
    sort_fields = sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(schema).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
