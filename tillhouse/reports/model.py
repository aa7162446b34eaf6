"""The reporting model: the sales table joined to its four dimensions.

Reports take the model as a DataFrame. The optimiser prunes unused columns and pushes filters down to
the dimensions. The normalised layer and the star schema share a structure, so either can be the source.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull

from tillhouse.operators.constraints import foreign_key_violations
from tillhouse.operators.joins import lookup
from tillhouse.operators.periods import overlaps, distinct_periods
from tillhouse.operators.sizes import is_broadcastable, materialise_unless_small
from tillhouse.schemas import (
    BRANCH,
    CUSTOMER,
    DAY,
    DIMENSIONS,
    FACT_SALES,
    PRODUCT,
    STAR,
    Dimension,
)
from tillhouse.sources.tables import LayerTables

MODEL_VIEW = "sales_model"

NATURAL_KEYS = (
    "customer_type",
    "gender",
    "product_line",
    "unit_price",
    "branch_code",
    "city",
    "full_date",
)

_FIELD_ORDER = (BRANCH, CUSTOMER, DAY, PRODUCT)


def sales_with_dimensions(
    tables: LayerTables, *dimensions: Dimension, how: str = "inner"
) -> DataFrame:
    """Join the sales table to the given dimensions.

    An inner join drops sales with a null or unmatched foreign key. The jobs validate the foreign keys of the
    layers they build, so a report on such a layer only needs to join the dimensions it uses.
    """
    return with_attributes(tables.sales, tables, dimensions, how)


def with_attributes(
    sales: DataFrame, tables: LayerTables, dimensions: Iterable[Dimension], how: str
) -> DataFrame:
    """Add the given dimensions' attributes to any DataFrame that has their foreign keys."""
    for dimension in sorted(dimensions, key=DIMENSIONS.index):
        sales = lookup(sales, tables.dimension(dimension), [dimension.id], how)
    return sales


def prune_sales_by_date(tables: LayerTables) -> DataFrame:
    """Pre-filter sales by the layer's date condition. The result may still include other dates.

    A join alone would scan all sales. Range predicates on the date id are pushed down to the scan, which can
    then skip pages in files sorted by date.
    """
    if DAY not in tables.conditions:
        return tables.sales
    date_ids = distinct_periods(tables.dimension(DAY), DAY.id)
    return tables.sales.filter(
        overlaps([(date_id, date_id) for date_id in date_ids], DAY.id)
    )


def sales_model(tables: LayerTables) -> DataFrame:
    """Build the 28-column model by inner joining sales to all four dimensions.

    Each dimension's id is repeated with its table name as a suffix, as in `date_id_dim_date`.
    """
    columns = list(FACT_SALES.columns)
    for dimension in _FIELD_ORDER:
        table = STAR.dimensions[dimension]
        columns += [
            col(dimension.id).alias(f"{dimension.id}_{table.name}"),
            *table.columns[1:],
        ]
    return sales_with_dimensions(tables, *DIMENSIONS).select(*columns)


def model_without_products(tables: LayerTables) -> DataFrame:
    """Return the model's rows without product line and unit price, for reports that use neither.

    Only the product dimension can be too large to broadcast. In that case, the few orphaned product ids are
    found first and removed with an anti join, which still avoids shuffling the sales.
    """
    sales = sales_with_dimensions(tables, CUSTOMER, BRANCH, DAY)
    products = tables.dimension(PRODUCT).select(PRODUCT.id)
    if is_broadcastable(products):
        return sales.join(broadcast(products), PRODUCT.id, "semi")
    orphaned_ids = materialise_unless_small(
        foreign_key_violations(tables.sales, products, [PRODUCT.id])
    )
    return lookup(
        sales.filter(isnotnull(PRODUCT.id)), orphaned_ids, [PRODUCT.id], "anti"
    )


def product_lines(tables: LayerTables) -> DataFrame:
    """Return the mapping from product id to product line."""
    return tables.dimension(PRODUCT).select(PRODUCT.id, "product_line")


def model_statement(database: str) -> str:
    """Build the model's SQL query over the star schema in `database`, which must be a valid SQL identifier."""
    columns = [f"sales.{column}" for column in FACT_SALES.columns]
    joins = []
    for dimension in _FIELD_ORDER:
        table = STAR.dimensions[dimension]
        columns += [
            f"{table.name}.{dimension.id} AS {dimension.id}_{table.name}",
            *table.columns[1:],
        ]
        joins.append(
            f"JOIN {database}.{table.name} ON {table.name}.{dimension.id} = sales.{dimension.id}"
        )
    return f"SELECT {', '.join(columns)} FROM {database}.{FACT_SALES.name} AS sales {' '.join(joins)}"


def register_model(tables: LayerTables, view_name: str = MODEL_VIEW) -> DataFrame:
    """Register the model as a temporary view and return it."""
    model = sales_model(tables)
    model.createOrReplaceTempView(view_name)
    return model


def facts_with_keys(tables: LayerTables, *measures: str) -> DataFrame:
    """Return each invoice with its four surrogate keys, their natural keys and the given measures."""
    id_columns = [dimension.id for dimension in (CUSTOMER, PRODUCT, BRANCH, DAY)]
    return sales_with_dimensions(tables, *DIMENSIONS).select(
        "invoice_id", *id_columns, *NATURAL_KEYS, *measures
    )
