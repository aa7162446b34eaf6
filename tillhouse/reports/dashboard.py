"""Sales dashboard sheets.

Each sheet defines an aggregation grain and a function that derives its metrics from the aggregates. A sheet
can be computed individually, while `refresh` aggregates at all grains in a single pass over the sales.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    dayofmonth,
    isnotnull,
    lit,
    month,
    row_number,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.amounts import safe_divide
from tillhouse.functions.conditions import all_of
from tillhouse.operators.joins import union_all
from tillhouse.operators.sizes import is_broadcastable
from tillhouse.reports.model import (
    model_without_products,
    product_lines,
    sales_model,
    prune_sales_by_date,
    with_attributes,
)
from tillhouse.reports.parameters import DEFAULTS, Parameters
from tillhouse.reports.sums import (
    roll_up_to_product_line,
    aggregate_by_product_line,
    sales_aggregates,
)
from tillhouse.schemas import (
    CUSTOMER,
    DAY,
    EXACT_DECIMAL,
    MONEY_SUM,
    PRODUCT,
    Dimension,
)
from tillhouse.sources.scratch import materialise
from tillhouse.sources.tables import LayerTables

Grain = tuple[str, ...]

_DATE_PARTS = {"month": month, "day": dayofmonth}


@dataclass(frozen=True, eq=False)
class Sheet:
    """A dashboard sheet. `grain` may include the sale date's `month` and `day`, which aggregate across years.

    If present, `product_line` must come first. `filters` select the sales shown, using columns of the grain.
    """

    name: str
    grain: Grain
    present: Callable[[DataFrame], DataFrame]
    filters: Mapping[Dimension, Callable[[Parameters], Column]] = field(
        default_factory=dict
    )

    @property
    def shows_lines(self) -> bool:
        return self.grain[0] == "product_line"

    def compute(self, model: DataFrame, parameters: Parameters = DEFAULTS) -> DataFrame:
        """Compute the sheet's metrics from a sales model, which may already be filtered by a selection."""
        return self.finish(
            _with_date_parts(model, self.grain)
            .groupBy(*self.grain)
            .agg(*sales_aggregates()),
            parameters,
        )

    def compute_layer(
        self, tables: LayerTables, parameters: Parameters = DEFAULTS
    ) -> DataFrame:
        """Compute the sheet's metrics from a layer without shuffling sales rows, regardless of the product count."""
        if not self.shows_lines:
            return self.compute(model_without_products(tables), parameters)
        filtered = self._restrict(tables, parameters)
        return self._compute_with(
            filtered.sales, filtered, tables.layer.dimensions, parameters
        )

    def compute_validated(
        self, tables: LayerTables, parameters: Parameters = DEFAULTS
    ) -> DataFrame:
        """Compute the sheet's metrics from a layer with referential integrity, such as a built star schema.

        Unused dimensions are not joined, and any date filter is pushed down to the sales scan.
        """
        columns = {"full_date" if name in _DATE_PARTS else name for name in self.grain}
        dimensions = [
            dimension
            for dimension, table in tables.layer.dimensions.items()
            if columns & set(table.columns)
        ]
        filtered = self._restrict(tables, parameters)
        return self._compute_with(
            prune_sales_by_date(filtered), filtered, dimensions, parameters
        )

    def shows(self, parameters: Parameters) -> Column:
        """Return a predicate that is true for sales matching all of the sheet's filters."""
        return all_of(condition(parameters) for condition in self.filters.values())

    def finish(self, summed: DataFrame, parameters: Parameters) -> DataFrame:
        """Filter the aggregates at the sheet's grain and derive its metrics."""
        return self.present(summed.filter(self.shows(parameters)))

    def _restrict(self, tables: LayerTables, parameters: Parameters) -> LayerTables:
        return tables.restricted(
            {
                dimension: condition(parameters)
                for dimension, condition in self.filters.items()
            }
        )

    def _compute_with(
        self,
        sales: DataFrame,
        tables: LayerTables,
        dimensions: Collection[Dimension],
        parameters: Parameters,
    ) -> DataFrame:
        sales = with_attributes(sales, tables, {*dimensions} - {PRODUCT}, "inner")
        if not self.shows_lines:
            return self.compute(sales, parameters)
        summed = aggregate_by_product_line(
            _with_date_parts(sales, self.grain), product_lines(tables), self.grain[1:]
        )
        return self.finish(summed, parameters)


def _city_payment_sheet(summed: DataFrame) -> DataFrame:
    return summed.select("city", "payment_method", "total_sum")


def _city_branch_sheet(summed: DataFrame) -> DataFrame:
    return summed.select("city", "branch_code", "total_sum", "single_total")


def _mean_bill_sheet(summed: DataFrame) -> DataFrame:
    mean_bill = safe_divide(col("total_sum"), col("bill_count")).alias("mean_bill")
    daily_metrics = summed.select("month", "day", "bill_count", "total_sum", mean_bill)
    return daily_metrics.withColumnsRenamed({"month": "month_no", "day": "day_no"})


def _extreme_days_sheet(summed: DataFrame) -> DataFrame:
    # Compare means as decimals so that equal means tie exactly and ties resolve to the earlier day.
    mean = try_divide(col("total_sum").cast(EXACT_DECIMAL), col("bill_count"))
    low = F.min(struct(mean, "day_no", "mean_bill"))
    high = F.min(struct(-mean, "day_no", "mean_bill"))
    return (
        _mean_bill_sheet(summed)
        .filter(isnotnull("month_no") & (col("bill_count") > 0))
        .groupBy("month_no")
        .agg(
            low["day_no"].alias("low_day"),
            low["mean_bill"].alias("low_mean"),
            high["day_no"].alias("high_day"),
            high["mean_bill"].alias("high_mean"),
        )
    )


def _rating_sheet(summed: DataFrame) -> DataFrame:
    rating_mean = safe_divide(col("rating_sum"), col("rating_count")).alias(
        "rating_mean"
    )
    return summed.select(
        "product_line", col("month").alias("month_no"), rating_mean, "rating_sum"
    )


def _rating_ranks_sheet(summed: DataFrame) -> DataFrame:
    window = Window.partitionBy("product_line").orderBy(
        asc_nulls_first("rating_sum"), "month_no"
    )
    position = row_number().over(window).alias("sort_position")
    monthly_ratings = _rating_sheet(summed).filter(isnotnull("month_no"))
    return monthly_ratings.select(
        "product_line", "month_no", "rating_sum", "rating_mean", position
    )


def _basket_sheet(summed: DataFrame) -> DataFrame:
    window = Window.partitionBy("gender", "customer_type").orderBy(
        asc_nulls_first("product_line")
    )
    return summed.select(
        "product_line",
        "customer_id",
        "total_sum",
        row_number().over(window).alias("sort_position"),
    )


CITY_PAYMENT = Sheet("city_payment", ("city", "payment_method"), _city_payment_sheet)
CITY_BRANCH = Sheet("city_branch", ("city", "branch_code"), _city_branch_sheet)
MEAN_BILL = Sheet("mean_bill", ("month", "day"), _mean_bill_sheet)
EXTREME_DAYS = Sheet("extreme_days", ("month", "day"), _extreme_days_sheet)
RATING = Sheet(
    "rating",
    ("product_line", "month", "month_no"),
    _rating_sheet,
    {DAY: Parameters.in_month},
)
RATING_RANKS = Sheet("rating_ranks", ("product_line", "month"), _rating_ranks_sheet)
BASKET = Sheet(
    "basket",
    ("product_line", "gender", "customer_type"),
    _basket_sheet,
    {CUSTOMER: Parameters.in_customer_group},
)

DASHBOARD = (CITY_PAYMENT, CITY_BRANCH, MEAN_BILL, EXTREME_DAYS, RATING, BASKET)
SHEETS = {sheet.name: sheet for sheet in (*DASHBOARD, RATING_RANKS)}


def refresh(
    tables: LayerTables, parameters: Parameters = DEFAULTS
) -> dict[str, DataFrame]:
    """Return each dashboard sheet's metrics by name. Sales are aggregated once, so all sheets are consistent."""
    product_line_lookup = product_lines(tables)
    if is_broadcastable(product_line_lookup):
        summed = _sum_at_grains(
            sales_model(tables), {sheet: sheet.grain for sheet in DASHBOARD}
        )
    else:
        # Aggregate product line sheets by product first. Sales a sheet filters out are grouped under a null product id.
        key_columns = {
            sheet: f"{sheet.name}_product" for sheet in DASHBOARD if sheet.shows_lines
        }
        key_exprs = {
            column: when(sheet.shows(parameters), col(PRODUCT.id))
            for sheet, column in key_columns.items()
        }
        grains = {
            sheet: (key_columns.get(sheet, sheet.grain[0]), *sheet.grain[1:])
            for sheet in DASHBOARD
        }
        summed = _sum_at_grains(
            model_without_products(tables).withColumns(key_exprs), grains
        )
        for sheet, column in key_columns.items():
            by_product = summed[sheet].withColumnRenamed(column, PRODUCT.id)
            summed[sheet] = roll_up_to_product_line(
                by_product, product_line_lookup, sheet.grain[1:]
            )
    return {sheet.name: sheet.finish(summed[sheet], parameters) for sheet in DASHBOARD}


def as_marks(
    sheets: Mapping[str, DataFrame], parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Union the refreshed sheets into one row per chart mark, with two labels and the measure's sum and mean."""
    null_mean = lit(None).cast("double")
    projections = {
        CITY_PAYMENT: ("city", "payment_method", "total_sum", null_mean),
        CITY_BRANCH: ("city", "branch_code", "total_sum", null_mean),
        MEAN_BILL: ("month_no", "day_no", "total_sum", "mean_bill"),
        RATING: ("product_line", "month_no", "rating_sum", "rating_mean"),
        BASKET: (
            "product_line",
            lit(parameters.customer_group),
            "total_sum",
            null_mean,
        ),
    }
    return union_all(
        sheets[sheet.name]
        .select(*columns)
        .toDF("first_label", "second_label", "measure_sum", "measure_mean")
        .select(
            lit(sheet.name).alias("sheet"),
            col("first_label").cast("string"),
            col("second_label").cast("string"),
            col("measure_sum").cast(MONEY_SUM),
            "measure_mean",
        )
        for sheet, columns in projections.items()
    )


def _with_date_parts(model: DataFrame, fields: Collection[str]) -> DataFrame:
    return model.withColumns(
        {
            name: part("full_date")
            for name, part in _DATE_PARTS.items()
            if name in fields
        }
    )


def _sum_at_grains(
    sales: DataFrame, grains: Mapping[Sheet, Grain]
) -> dict[Sheet, DataFrame]:
    grouping_sets = list(dict.fromkeys(grains.values()))
    fields = list(dict.fromkeys(name for grain in grouping_sets for name in grain))
    grouped = _with_date_parts(sales, fields).groupingSets(grouping_sets, *fields)
    summed = materialise(
        grouped.agg(F.grouping_id().alias("rolled_up"), *sales_aggregates())
    )

    def filter_to_grain(grain: Grain) -> DataFrame:
        grouping_id = sum(
            1 << bit for bit, name in enumerate(reversed(fields)) if name not in grain
        )
        return summed.filter(col("rolled_up") == grouping_id)

    return {sheet: filter_to_grain(grain) for sheet, grain in grains.items()}
