"""Builders for small test tables. All sales, stores and invoice IDs are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.operators.skew import HOT_KEY_SETTING
from tillhouse.schemas import RECORD_FIELDS
from tillhouse.sources.inputs import EXTRACT_TABLES

# Force large-data query plans on small tables: disable broadcast joins and trigger hot key handling.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_SETTING: "2",
}

NOON = datetime(2026, 1, 5, 12, tzinfo=UTC)

DEFAULT_SALE = dict(
    branch="A",
    city="Ashford",
    customer_type="Normal",
    gender="Male",
    product_line="Tea",
    unit_price="10",
    quantity=2,
    tax_5_percent="1",
    total="21",
    payment_method="Cash",
    cogs="15",
    gross_margin_percentage="25",
    gross_income="5",
    rating="7.5",
)


def record(invoice_id, **changes) -> dict:
    return {
        **DEFAULT_SALE,
        "invoice_id": invoice_id,
        "quantity": "2",
        "sale_date": "1/5/2025",
        "sale_time": "9:05",
        **changes,
    }


def staged(invoice_id, **changes) -> dict:
    date_fields = dict(
        sale_date=date(2025, 1, 5), day_no=5, month_no=1, year_no=2025, weekday="Sunday"
    )
    return {
        **DEFAULT_SALE,
        "invoice_id": invoice_id,
        **date_fields,
        "sale_time": "09:05:00",
        **changes,
    }


def stored(invoice_id, **changes) -> dict:
    foreign_keys = dict(customer_id=1, product_id=1, branch_id=1, date_id=1)
    return {
        **DEFAULT_SALE,
        "invoice_id": invoice_id,
        **foreign_keys,
        "sale_time": "09:05:00",
        **changes,
    }


def make_delivery(delivery_id, invoice_id, **changes) -> dict:
    metadata = dict(
        delivery_id=delivery_id,
        received_at=NOON + timedelta(seconds=delivery_id),
        is_void=False,
    )
    return {
        **DEFAULT_SALE,
        "invoice_id": invoice_id,
        **metadata,
        "sold_at": NOON,
        **changes,
    }


def day(date_id, full_date: date) -> dict:
    date_fields = dict(
        day_no=full_date.day,
        month_no=full_date.month,
        year_no=full_date.year,
        weekday=f"{full_date:%A}",
    )
    return dict(date_id=date_id, full_date=full_date, **date_fields)


DIMENSION_ROWS = dict(
    nds_customers=[dict(customer_id=1, customer_type="Normal", gender="Male")],
    nds_products=[dict(product_id=1, product_line="Tea", unit_price="10")],
    nds_branches=[dict(branch_id=1, branch_code="A", city="Ashford")],
    nds_dates=[day(1, date(2025, 1, 5))],
)


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named extract's schema. Decimals may be strings; missing columns are null."""
    table = EXTRACT_TABLES[table_name]
    decimal_cols = table.decimals
    typed_rows = [
        {
            c: Decimal(v) if c in decimal_cols and v is not None else v
            for c, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema=to_arrow_schema(table.schema))


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), EXTRACT_TABLES[table_name].schema
    )


def write_extracts(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write one Parquet file per extract table; omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in EXTRACT_TABLES:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def format_csv_line(fields: Mapping, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(
        fields[name] for name in RECORD_FIELDS
    )
    return buffer.getvalue()


def write_exports(
    output_dir: Path, files: Mapping[str, Iterable[Mapping | str]], line_end: str = "\n"
) -> str:
    """Write CSV exports from records or preformatted lines, with a dummy header that matches no schema field."""
    output_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        csv_lines = [
            "Some,other,wording",
            *(
                line if isinstance(line, str) else format_csv_line(line)
                for line in lines
            ),
            "",
        ]
        (output_dir / name).parent.mkdir(exist_ok=True)
        (output_dir / name).write_bytes(line_end.join(csv_lines).encode())
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for multiple columns, with nulls first."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [value for (value,) in rows] if len(columns) == 1 else rows


def get_query_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
