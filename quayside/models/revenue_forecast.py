"""Forecast each category's daily revenue from day-of-week seasonality and a linear trend."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    unix_date,
    when,
)

from quayside.functions.numbers import is_finite
from quayside.operators.extracts import deduplicate_by_key
from quayside.operators.joins import lookup_join
from quayside.operators.reuse import materialize_with_metrics
from quayside.sources.datasets import read_extracts

_WEEK = 7
MIN_HISTORY_DAYS = 2 * _WEEK


def compute_daily_category_revenue(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Sum `revenue` by `category` and `order_date` over distinct order lines with finite totals."""
    dates = deduplicate_by_key(tables["orders"], "order_id", "order_date").dropna()
    categories = deduplicate_by_key(
        tables["products"], "product_id", "category"
    ).dropna()
    lines = tables["order_items"].filter(is_finite("line_total")).distinct()
    lines = lookup_join(
        lookup_join(lines, dates, "order_id", "inner"),
        categories,
        "product_id",
        "inner",
    )
    return lines.groupBy("category", "order_date").agg(
        F.sum("line_total").alias("revenue")
    )


def forecast_revenue(daily_revenue: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast the next `horizon_days` by least squares. Return no rows for under two weeks of history.

    All categories share one date range, in which missing days count as zero revenue. The fit thus
    has a closed form that needs eight sums per category, and missing days never need to be filled.
    """
    daily_revenue, date_range = materialize_with_metrics(
        daily_revenue,
        first=F.min(unix_date("order_date")),
        last=F.max(unix_date("order_date")),
    )
    num_days = (
        0
        if date_range["first"] is None
        else date_range["last"] - date_range["first"] + 1
    )
    if num_days < MIN_HISTORY_DAYS:
        return daily_revenue.toDF("category", "forecast_date", "forecast").limit(0)

    # Day and weekday indices are both relative to the first day of the history.
    days_by_weekday = [range(weekday, num_days, _WEEK) for weekday in range(_WEEK)]
    midpoints = [(days[0] + days[-1]) / 2 for days in days_by_weekday]
    sum_of_squares = sum((day - midpoints[day % _WEEK]) ** 2 for day in range(num_days))
    day = unix_date("order_date") - date_range["first"]
    revenue = col("revenue")
    weekday_means = (
        F.sum(when(day % _WEEK == weekday, revenue).otherwise(0)) / len(days)
        for weekday, days in enumerate(days_by_weekday)
    )
    coefficients = daily_revenue.groupBy("category").agg(
        array(*weekday_means).alias("levels"),
        (F.sum((day - lit(midpoints)[day % _WEEK]) * revenue) / sum_of_squares).alias(
            "slope"
        ),
    )

    forecast_day = col("day")
    trend = col("slope") * (forecast_day - lit(midpoints)[forecast_day % _WEEK])
    future_days = explode(sequence(lit(num_days), lit(num_days + horizon_days - 1)))
    return coefficients.withColumn("day", future_days).select(
        "category",
        date_from_unix_date(forecast_day + date_range["first"]).alias("forecast_date"),
        (col("levels")[forecast_day % _WEEK] + trend).alias("forecast"),
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 14 days of revenue per category from the landed extracts."""
    return forecast_revenue(
        compute_daily_category_revenue(read_extracts(spark, data_dir))
    )


REVENUE_FORECAST_SQL = """
WITH daily AS (
    SELECT category, day, sum(line_total) AS revenue
    FROM (SELECT DISTINCT * FROM landing_order_items WHERE isfinite(line_total))
    JOIN (SELECT order_id, min(order_date) - DATE '0001-01-01' AS day
          FROM landing_orders GROUP BY 1) USING (order_id)
    JOIN (SELECT product_id, min(category) AS category
          FROM landing_products GROUP BY 1) USING (product_id)
    WHERE category IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
),
spans AS (SELECT DISTINCT category, min(day) OVER () AS lo, max(day) OVER () AS hi FROM daily),
calendar AS (SELECT *, unnest(generate_series(lo, hi + 14)) AS day FROM spans WHERE hi - lo >= 13),
centred AS (
    SELECT category, day, hi, coalesce(revenue, 0) AS y,
           day - avg(day) FILTER (day <= hi) OVER weekday AS x,
           avg(coalesce(revenue, 0)) FILTER (day <= hi) OVER weekday AS level
    FROM calendar LEFT JOIN daily USING (category, day)
    WINDOW weekday AS (PARTITION BY category, day % 7)
)
SELECT category, DATE '0001-01-01' + day::INTEGER AS forecast_date,
       level + x * regr_slope(y - level, x) FILTER (day <= hi) OVER (PARTITION BY category)
           AS forecast
FROM centred QUALIFY day > hi
"""
