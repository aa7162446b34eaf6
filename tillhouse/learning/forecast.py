"""Four-week forecast of daily sales counts per product line, backtested on the last four weeks of data.

Daily counts for a single product line are too noisy to estimate weekly or yearly seasonality, so both are
estimated across all lines. The forecast for a line and day is the product of four factors: the sales level
of the last four weeks; a seasonal index (sales in the same horizon week of prior years, relative to the four
weeks before the horizon); the weekday's share of weekly sales; and the line's share of recent sales.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    floor,
    lit,
    pmod,
    posexplode,
    when,
)

from tillhouse.functions.amounts import coalesce_zero
from tillhouse.functions.conditions import all_present
from tillhouse.sources.scratch import materialise

HORIZON_WEEKS = 4
HORIZON_DAYS = 7 * HORIZON_WEEKS
WEEKDAY_LOOKBACK_WEEKS = 52

_SEASONAL_PERIOD_DAYS = 364
_SHARE_HALF_LIFE_DAYS = 90
# Pseudocount added to every week and weekday to smooth seasonality estimated from sparse data.
_PRIOR_SALES = 25.0


def backtest_forecast(sales: DataFrame) -> DataFrame:
    """Return `actual_count` and `forecast_count` for each of the last 28 days, per product line in the history.

    `sales` must contain `product_line` and `full_date`. Those 28 days are held out from the forecast's input.
    """
    valid_sales = sales.filter(all_present("product_line", "full_date"))
    daily_counts = materialise(
        valid_sales.groupBy("product_line", "full_date").agg(
            count("*").alias("actual_count")
        )
    )
    end_date = daily_counts.agg(F.max("full_date")).first()[0] or date.today()
    start_date = end_date - timedelta(HORIZON_DAYS - 1)
    return (
        forecast(daily_counts.filter(col("full_date") < start_date), start_date)
        .join(daily_counts, ["product_line", "full_date"], "left")
        .select(
            "product_line",
            "full_date",
            coalesce_zero("actual_count").alias("actual_count"),
            "forecast_count",
        )
    )


def forecast(
    history: DataFrame,
    start_date: date,
    weekday_lookback_weeks: int = WEEKDAY_LOOKBACK_WEEKS,
) -> DataFrame:
    """Return `forecast_count` per product line for 28 days from `start_date`, given past daily `actual_count`.

    Shopping patterns drift, so weekday shares use only the last `weekday_lookback_weeks` complete weeks.
    """
    history = history.withColumn("age", datediff(lit(start_date), "full_date"))
    decayed_sales = F.sum(
        col("actual_count") * F.pow(0.5, col("age") / _SHARE_HALF_LIFE_DAYS)
    )
    history_days, total_weight = history.agg(
        coalesce_zero(F.max("age")), decayed_sales
    ).first()
    line_share = col("weight") / total_weight if total_weight else lit(0.0)
    daily_totals = _forecast_total_sales(
        history, history_days, 7 * min(history_days // 7, weekday_lookback_weeks)
    )
    return (
        history.groupBy("product_line")
        .agg(decayed_sales.alias("weight"))
        .select("*", posexplode(lit(daily_totals)).alias("days_ahead", "chain_count"))
        .select(
            "product_line",
            date_add(lit(start_date), "days_ahead").alias("full_date"),
            (col("chain_count") * line_share).alias("forecast_count"),
        )
    )


def _forecast_total_sales(
    history: DataFrame, history_days: int, weekday_lookback_days: int
) -> list[float]:
    """Forecast total sales across all product lines for each day of the horizon."""
    age = col("age")
    # Offset in days from the horizon start in the same seasonal cycle; negative for the four weeks before it.
    offset = pmod(HORIZON_DAYS - age, _SEASONAL_PERIOD_DAYS) - HORIZON_DAYS
    in_full_prior_year = (age > HORIZON_DAYS) & (
        age + offset + HORIZON_DAYS <= history_days
    )

    def sum_sales_if(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("actual_count"))))

    recent_sales, baseline_sales, weekly_sales, weekday_sales = history.agg(
        sum_sales_if(age <= HORIZON_DAYS),
        sum_sales_if(in_full_prior_year & (offset < 0)),
        array(
            *[
                sum_sales_if(in_full_prior_year & (floor(offset / 7) == week))
                for week in range(HORIZON_WEEKS)
            ]
        ),
        array(
            *[
                sum_sales_if((age <= weekday_lookback_days) & (pmod(-age, 7) == day))
                for day in range(7)
            ]
        ),
    ).first()

    weekly_level = 7 * recent_sales / max(min(history_days, HORIZON_DAYS), 1)
    seasonal_indices = [
        (sales + _PRIOR_SALES) / (baseline_sales / HORIZON_WEEKS + _PRIOR_SALES)
        for sales in weekly_sales
    ]
    weekday_shares = [
        (sales + _PRIOR_SALES) / (sum(weekday_sales) + 7 * _PRIOR_SALES)
        for sales in weekday_sales
    ]
    return [
        weekly_level * seasonal_index * share
        for seasonal_index in seasonal_indices
        for share in weekday_shares
    ]
