"""Warehouse table definitions: schemas, string length limits and keys.

Sales pass through three layers. Staging holds typed invoices as they were exported. The normalised
layer extracts customers, products, stores and dates into dimensions and stores amounts to two decimal
places. The star schema is a narrower copy for reporting. Parquet does not enforce the length limits
or keys declared here, so the jobs do.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

EXACT_DECIMAL = DecimalType(38, 18)
SOURCE_DECIMAL = DecimalType(18, 6)
BILL_AMOUNT = DecimalType(18, 2)
MONEY = DecimalType(10, 2)
PERCENTAGE = DecimalType(5, 2)
RATING = DecimalType(3, 1)

MONEY_SUM = DecimalType(20, 2)
SOURCE_SUM = DecimalType(28, 2)
EXACT_SUM = DecimalType(38, 2)
RATING_SUM = DecimalType(20, 1)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema.

    `widths` holds the string length limits, in code points, that this table introduces. Limits already
    enforced by an upstream layer are not repeated.
    """

    name: str
    schema: StructType
    widths: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def types(self) -> dict[str, DataType]:
        return {column.name: column.dataType for column in self.schema}

    @property
    def decimals(self) -> dict[str, DecimalType]:
        return {
            name: data_type
            for name, data_type in self.types.items()
            if isinstance(data_type, DecimalType)
        }


def _sale_columns(
    measure_type: DataType, quantity: DataType, **time_columns: DataType
) -> dict[str, DataType]:
    """Return the invoice columns, using the given table-specific measure types and date/time columns."""
    return dict(
        invoice_id=TEXT,
        branch=TEXT,
        city=TEXT,
        customer_type=TEXT,
        gender=TEXT,
        product_line=TEXT,
        unit_price=measure_type,
        quantity=quantity,
        tax_5_percent=measure_type,
        total=measure_type,
        **time_columns,
        payment_method=TEXT,
        cogs=measure_type,
        gross_margin_percentage=measure_type,
        gross_income=measure_type,
        rating=measure_type,
    )


_DATE_PARTS = dict(day_no=INT, month_no=INT, year_no=INT, weekday=TEXT)
_STAGING_TIME_COLUMNS = dict(sale_date=DATE, **_DATE_PARTS, sale_time=TEXT)
_DIMENSION_IDS = dict(customer_id=LONG, product_id=LONG, branch_id=LONG, date_id=LONG)
_FEED_SALE_COLUMNS = _sale_columns(SOURCE_DECIMAL, INT, sold_at=TIMESTAMP)

RECORD_SCHEMA = build_schema(
    **_sale_columns(TEXT, TEXT, sale_date=TEXT, sale_time=TEXT)
)
RECORD_FIELDS = tuple(RECORD_SCHEMA.fieldNames())
SALE_FIELDS = tuple(_FEED_SALE_COLUMNS)
# Branch codes are not unique across cities, so a store needs a composite key.
STORE_KEY = ("branch", "city")

STAGING = Table(
    "sales_data",
    build_schema(**_sale_columns(EXACT_DECIMAL, INT, **_STAGING_TIME_COLUMNS)),
    dict(
        invoice_id=50,
        branch=5,
        city=50,
        customer_type=50,
        gender=10,
        product_line=100,
        payment_method=50,
    ),
)

NDS_CUSTOMERS = Table(
    "nds_customers",
    build_schema(customer_id=LONG, customer_type=TEXT, gender=TEXT),
    dict(customer_type=20),
)
NDS_PRODUCTS = Table(
    "nds_products", build_schema(product_id=LONG, product_line=TEXT, unit_price=MONEY)
)
NDS_BRANCHES = Table(
    "nds_branches", build_schema(branch_id=LONG, branch_code=TEXT, city=TEXT)
)
NDS_DATES = Table(
    "nds_dates", build_schema(date_id=LONG, full_date=DATE, **_DATE_PARTS)
)
NDS_SALES = Table(
    "nds_sales",
    build_schema(
        invoice_id=TEXT,
        **_DIMENSION_IDS,
        sale_time=TEXT,
        quantity=INT,
        tax_5_percent=MONEY,
        total=MONEY,
        payment_method=TEXT,
        cogs=MONEY,
        gross_margin_percentage=PERCENTAGE,
        gross_income=MONEY,
        rating=RATING,
    ),
    dict(invoice_id=20, payment_method=20),
)

DIM_CUSTOMER = Table("dim_customer", NDS_CUSTOMERS.schema)
DIM_PRODUCT = Table("dim_product", NDS_PRODUCTS.schema, dict(product_line=50))
DIM_BRANCH = Table("dim_branch", NDS_BRANCHES.schema, dict(branch_code=1))
DIM_DATE = Table("dim_date", NDS_DATES.schema)
FACT_SALES = Table(
    "fact_sales",
    build_schema(
        invoice_id=TEXT,
        **_DIMENSION_IDS,
        sale_time=TEXT,
        quantity=INT,
        total=MONEY,
        tax_5_percent=MONEY,
        gross_income=MONEY,
        cogs=MONEY,
        rating=RATING,
        payment_method=TEXT,
    ),
)

QUALITY_LOG = Table(
    "data_quality_log",
    build_schema(
        check_id=LONG,
        check_name=TEXT,
        check_description=TEXT,
        check_result=TEXT,
        row_count=LONG,
        check_timestamp=TIMESTAMP,
    ),
)

EXPORT_LINES = Table(
    "export_lines", build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)
)
SALES_RAW = Table("sales_raw", RECORD_SCHEMA)
STAGING_EXTRACT = Table(
    STAGING.name,
    build_schema(**_sale_columns(SOURCE_DECIMAL, INT, **_STAGING_TIME_COLUMNS)),
)
TILL_FEED = Table(
    "till_feed",
    build_schema(
        delivery_id=LONG, received_at=TIMESTAMP, is_void=BOOLEAN, **_FEED_SALE_COLUMNS
    ),
)
TILL_BACKLOG = Table("till_backlog", TILL_FEED.schema)
MARK_SELECTIONS = Table(
    "mark_selections",
    build_schema(
        selection_id=LONG,
        field_set=TEXT,
        customer_flag=BOOLEAN,
        month_no=INT,
        day_no=INT,
        branch_code=TEXT,
        city=TEXT,
        payment_method=TEXT,
        customer_type=TEXT,
        gender=TEXT,
        product_line=TEXT,
    ),
)


@dataclass(frozen=True)
class Dimension:
    """A dimension that sales reference by surrogate key. Ids ascend by the natural key columns, in the order listed."""

    name: str
    natural_key: tuple[str, ...]

    @property
    def id(self) -> str:
        return f"{self.name}_id"


# A customer row represents a group, not an individual. Gender comes first so that the ids of the four
# standard groups match the dashboard's numbering.
CUSTOMER = Dimension("customer", ("gender", "customer_type"))
PRODUCT = Dimension("product", ("product_line", "unit_price"))
BRANCH = Dimension("branch", ("branch_code", "city"))
DAY = Dimension("date", ("full_date",))

# Dimension join order. Only the product dimension can be too large to broadcast, so it is joined last,
# after filters on the other three have reduced the row count.
DIMENSIONS = (CUSTOMER, BRANCH, DAY, PRODUCT)


@dataclass(frozen=True, eq=False)
class Layer:
    """A sales table and the four dimension tables it references."""

    sales: Table
    dimensions: Mapping[Dimension, Table]

    @property
    def tables(self) -> tuple[Table, ...]:
        return (*self.dimensions.values(), self.sales)

    @property
    def widths(self) -> dict[str, int]:
        return {
            column: width
            for table in self.tables
            for column, width in table.widths.items()
        }

    @property
    def decimals(self) -> dict[str, DecimalType]:
        return {
            column: data_type
            for table in self.tables
            for column, data_type in table.decimals.items()
        }


NORMALISED = Layer(
    NDS_SALES,
    {
        CUSTOMER: NDS_CUSTOMERS,
        BRANCH: NDS_BRANCHES,
        DAY: NDS_DATES,
        PRODUCT: NDS_PRODUCTS,
    },
)
STAR = Layer(
    FACT_SALES,
    {CUSTOMER: DIM_CUSTOMER, BRANCH: DIM_BRANCH, DAY: DIM_DATE, PRODUCT: DIM_PRODUCT},
)
LAYER_TABLES = (STAGING, *NORMALISED.tables, *STAR.tables)

# Staging columns that are renamed in the normalised layer and downstream.
STAGING_TO_NORMALISED_NAMES = {"branch": "branch_code", "sale_date": "full_date"}
NORMALISED_TO_STAGING_NAMES = {
    name: staging_name for staging_name, name in STAGING_TO_NORMALISED_NAMES.items()
}
