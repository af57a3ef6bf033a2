"""Sales message reports: delivery lag, late data loss, sales spikes and heavy-hitter products."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    var_pop,
)

from quayside.functions.times import (
    HOUR,
    MINUTE,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from quayside.operators.joins import broadcast_if_small, lookup_join
from quayside.operators.messages import (
    VALIDATED_MESSAGES_SQL,
    finite_sales,
    filter_valid_messages,
)
from quayside.operators.ordered import (
    min_after,
    with_running_aggregates,
    with_trailing_aggregates,
)
from quayside.operators.reuse import materialize, materialize_with_metrics
from quayside.sources.datasets import read_dataset
from quayside.sources.tables import create_literal_df

LATENESS_THRESHOLDS_SEC = (0, 10, 60, 300, 1800, 21600)


def compute_loss_by_lateness(
    sales: DataFrame, thresholds_sec: Sequence[int] = LATENESS_THRESHOLDS_SEC
) -> DataFrame:
    """Compute the late sales that 60-second windows would drop at each allowed lateness.

    A window closes when the first sale published at or after its end plus the allowed lateness
    arrives; its later arrivals are dropped. Close times therefore need only the earliest arrival
    per publish-time bucket (`tick`), which avoids sorting all sales.
    """
    tick_sec = math.gcd(MINUTE, *thresholds_sec)
    sales = materialize(
        sales.select(
            time_bucket_index("publish_time", tick_sec).alias("tick"),
            "delivered_at",
            "sales",
        )
    ).withColumn("minute", floor(col("tick") / (MINUTE // tick_sec)))

    first_arrivals = sales.groupBy("tick").agg(
        F.min("delivered_at").alias("first_arrival")
    )
    deadlines = (
        sales.select("minute")
        .distinct()
        .withColumn("lateness_sec", explode(lit(list(thresholds_sec))))
        .withColumn(
            "tick", expr(f"((minute + 1) * {MINUTE} + lateness_sec) div {tick_sec}")
        )
    )
    # Deadline rows have a null first_arrival and sort first, so min_after includes their own tick.
    close_times = with_running_aggregates(
        deadlines.unionByName(first_arrivals, allowMissingColumns=True),
        [],
        ["tick", "first_arrival"],
        closed_at=min_after("first_arrival"),
    ).filter("minute IS NOT NULL")
    close_times_by_window = close_times.groupBy("minute").agg(
        collect_list(struct("lateness_sec", "closed_at")).alias("closings")
    )

    losses = (
        lookup_join(sales, broadcast_if_small(close_times_by_window), "minute")
        .select("minute", "sales", "delivered_at", inline("closings"))
        .filter("delivered_at > closed_at")
        .groupBy("lateness_sec")
        .agg(
            count("*").alias("lost_count"),
            F.sum("sales").alias("lost_sales"),
            count_distinct("minute").alias("windows_affected"),
        )
    )
    thresholds = create_literal_df(
        sales.sparkSession, zip(thresholds_sec), {"lateness_sec": "int"}
    )
    return thresholds.join(losses, "lateness_sec", "left").fillna(0)


def detect_sales_spikes(
    sales: DataFrame, baseline_minutes: int = 60, z_threshold: float = 4
) -> DataFrame:
    """Return minutes whose sales z-score against the trailing baseline exceeds `z_threshold`."""
    minute_totals, metrics = materialize_with_metrics(
        sales.groupBy(time_bucket_index("publish_time", MINUTE).alias("minute")).agg(
            F.sum("sales").alias("total_sales")
        ),
        first=F.min("minute"),
    )
    agg_funcs = {
        "busy": count,
        "mean": avg,
        "variance": var_pop,
        "low": F.min,
        "high": F.max,
    }
    baselines = with_trailing_aggregates(
        minute_totals,
        [],
        "minute",
        baseline_minutes,
        **{name: agg_func("total_sales") for name, agg_func in agg_funcs.items()},
    )

    # The aggregates cover only minutes with sales; pool them with the idle minutes, which total 0.
    active_minutes, mean, variance, min_sales, max_sales = map(col, agg_funcs)
    idle_minutes = baseline_minutes - active_minutes
    baseline_mean = mean * active_minutes / baseline_minutes
    sum_of_squares = (
        active_minutes * variance
        + mean * mean * active_minutes * idle_minutes / baseline_minutes
    )
    has_variance = (min_sales != max_sales) | ((idle_minutes > 0) & (max_sales != 0))
    stddev = sqrt(sum_of_squares / (baseline_minutes - 1))
    return (
        baselines.filter(
            has_variance & (col("minute") - baseline_minutes >= metrics["first"])
        )
        .select(
            timestamp_seconds((col("minute") + 1) * MINUTE).alias("window_end"),
            "total_sales",
            baseline_mean.alias("baseline_mean"),
            try_divide(col("total_sales") - baseline_mean, stddev).alias("z_score"),
        )
        .filter(col("z_score") > z_threshold)
    )


def compute_hourly_lag(deliveries: DataFrame) -> DataFrame:
    """Compute hourly percentiles of publish-to-delivery lag in seconds, within 0.05% rank error."""
    lag = seconds_between("publish_time", "delivered_at")
    return (
        deliveries.groupBy(time_bucket_start("publish_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("deliveries"),
            percentile_approx(lag, [0.5, 0.95, 0.99], 2000).alias("p"),
            F.max(lag).alias("max_lag"),
        )
        .selectExpr(
            "hour_start", "deliveries", "p[0] p50", "p[1] p95", "p[2] p99", "max_lag"
        )
    )


def find_heavy_hitter_products(messages: DataFrame) -> DataFrame:
    """Return all products with at least 1% of a day's messages, and none with less than 0.5%.

    A fixed-size frequent-items sketch estimates counts to within 0.1% of the daily total,
    regardless of product cardinality. The cutoff is 0.75%, midway between the two bounds.
    """
    return (
        messages.filter("product IS NOT NULL")
        .groupBy(utc_date("publish_time").alias("publish_date"))
        .agg(
            expr("approx_top_k(product, 200, 3000) AS top"),
            count("*").alias("day_total"),
        )
        .selectExpr(
            "publish_date", "inline(top) AS (product, approx_count)", "day_total"
        )
        .filter("approx_count >= 0.0075 * day_total")
    )


def lateness_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales that would be dropped at each allowed lateness, to help tune the setting."""
    return compute_loss_by_lateness(
        finite_sales(read_dataset(spark, data_dir, "sales_messages"))
    )


LATENESS_LOSS_SQL = f"""
WITH {VALIDATED_MESSAGES_SQL},
marked AS (
    SELECT *, max(publish_time) OVER (
        ORDER BY epoch_us(delivered_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM sales
),
choices AS (SELECT unnest({list(LATENESS_THRESHOLDS_SEC)}) AS lateness_sec)
SELECT lateness_sec, count(sales) AS lost_count, coalesce(sum(sales), 0) AS lost_sales,
       count(DISTINCT minute_end) AS windows_affected
FROM choices LEFT JOIN marked ON mark >= minute_end + to_seconds(lateness_sec) GROUP BY 1
"""


def window_sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-minute sales spikes against the previous hour, such as demand surges or replays."""
    return detect_sales_spikes(
        finite_sales(read_dataset(spark, data_dir, "sales_messages"))
    )


SALES_SPIKES_SQL = f"""
WITH {VALIDATED_MESSAGES_SQL},
totals AS (SELECT minute_end AS window_end, sum(sales) AS total_sales FROM sales GROUP BY 1),
minutes AS (
    SELECT unnest(generate_series(min(window_end), max(window_end), INTERVAL 1 MINUTE)) window_end
    FROM totals
),
baselines AS (
    SELECT window_end, total_sales, list(coalesce(total_sales, 0)) OVER (
        ORDER BY window_end ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS baseline
    FROM minutes LEFT JOIN totals USING (window_end)
)
SELECT window_end, total_sales, list_avg(baseline) AS baseline_mean,
       (total_sales - baseline_mean) / list_stddev_samp(baseline) AS z_score
FROM baselines WHERE len(baseline) = 60 AND list_min(baseline) < list_max(baseline) AND z_score > 4
"""


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly percentiles of publish-to-delivery lag, to detect backlogs."""
    return compute_hourly_lag(read_dataset(spark, data_dir, "sales_messages"))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's most frequent products without counting every distinct free-text name."""
    return find_heavy_hitter_products(
        filter_valid_messages(read_dataset(spark, data_dir, "sales_messages"))
    )
