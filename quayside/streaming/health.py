"""Streams that monitor the message flow for error rate spikes and activity gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, struct
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import MINUTE, seconds_between
from quayside.operators.messages import (
    ERRORS,
    VALIDATED_MESSAGES_SQL,
    validate_messages,
)
from quayside.operators.ordered import max_before, with_running_aggregates
from quayside.operators.reuse import cached
from quayside.schemas import DELIVERY_SCHEMA, Schema
from quayside.sources.tables import Table
from quayside.sources.upsert import upsert
from quayside.streaming.lateness import LatenessPolicy, window_ends
from quayside.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    StreamOptions,
    drain_messages,
    make_upsert_writer,
)
from quayside.streaming.windows import group_by_window, get_window_table

ERROR_ALERT_SCHEMA: Schema = {
    "window_end": "timestamp",
    "deliveries": "bigint",
    "dead_letters": "bigint",
    "top_error": "string",
}
ACTIVITY_GAP_SCHEMA: Schema = {
    "gap_start": "timestamp",
    "gap_end": "timestamp",
    "gap_sec": "double",
}
ACTIVITY_SCHEMA: Schema = {
    "window_end": "timestamp",
    "first_time": "timestamp",
    "last_time": "timestamp",
}


def start_error_alerts(
    deliveries: DataFrame,
    table: str,
    min_dead_letters: int = 3,
    max_percent: int = 20,
    lateness: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain an alert for each 15-minute window whose error rate exceeds `max_percent`.

    An alert is deleted if later deliveries bring the error rate back within the threshold.
    """
    error_ranks = [
        struct(
            (-count_if(col("error") == error)).alias("rank"), lit(error).alias("name")
        )
        for error in ERRORS
    ]
    counts_df = group_by_window(
        validate_messages(deliveries), "15 minutes", lateness
    ).agg(
        count("*").alias("deliveries"),
        count("error").alias("dead_letters"),
        least(*error_ranks).alias("top"),
    )
    windows_df = counts_df.selectExpr(
        "window.end AS window_end",
        "deliveries",
        "dead_letters",
        "top.name AS top_error",
    )
    error_count = col("dead_letters")
    should_alert = (error_count >= min_dead_letters) & (
        error_count * 100 > col("deliveries") * max_percent
    )
    alerts_table = get_window_table(deliveries.sparkSession, table, ERROR_ALERT_SCHEMA)
    write_batch = make_upsert_writer(alerts_table, ["window_end"], keep=should_alert)
    end_times = window_ends(15 * MINUTE)
    return LatenessPolicy(lateness, DELIVERY_SCHEMA).start(
        deliveries, windows_df, end_times, write_batch, alerts_table, options
    )


def start_silence_gaps(
    deliveries: DataFrame,
    table: str,
    longer_than_sec: int = 300,
    lateness: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a row for each gap of more than `longer_than_sec` between published messages.

    Such a gap cannot fit inside a window of that length, so only each window's first and last
    publish times are needed, regardless of volume. They are stored in `<table>_activity`, from
    which the gaps are derived. A late delivery splits or removes the gap it falls into.
    """
    spark = deliveries.sparkSession
    gaps_table = Table(spark, table, ACTIVITY_GAP_SCHEMA)
    activity_table = get_window_table(spark, f"{table}_activity", ACTIVITY_SCHEMA)

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as changes_df:
            upsert(activity_table, changes_df, ["window_end"])
        gaps_table.replace(_find_activity_gaps(activity_table.read(), longer_than_sec))

    activity_df = (
        group_by_window(deliveries, f"{longer_than_sec} seconds", lateness)
        .agg(
            F.min("publish_time").alias("first_time"),
            F.max("publish_time").alias("last_time"),
        )
        .selectExpr("window.end AS window_end", "first_time", "last_time")
    )
    end_times = window_ends(longer_than_sec)
    return LatenessPolicy(lateness, DELIVERY_SCHEMA).start(
        deliveries, activity_df, end_times, write_batch, gaps_table, options
    )


def _find_activity_gaps(activity_df: DataFrame, longer_than_sec: int) -> DataFrame:
    return (
        with_running_aggregates(
            activity_df, [], ["window_end"], gap_start=max_before("last_time")
        )
        .withColumnRenamed("first_time", "gap_end")
        .withColumn("gap_sec", seconds_between("gap_start", "gap_end"))
        .filter(col("gap_sec") > longer_than_sec)
    )


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages and return the 15-minute windows with an unusually high error rate."""
    return drain_messages(spark, data_dir, start_error_alerts).select(
        *ERROR_ALERT_SCHEMA
    )


ERROR_ALERTS_SQL = f"""
WITH {VALIDATED_MESSAGES_SQL},
counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, publish_time) + INTERVAL 15 MINUTE AS window_end,
           error, count(*) AS n, count(error) AS bad
    FROM judged GROUP BY 1, 2
)
SELECT window_end, sum(n)::BIGINT AS deliveries, sum(bad)::BIGINT AS dead_letters,
       first(error ORDER BY bad DESC, error) AS top_error
FROM counts GROUP BY 1 HAVING sum(bad) >= 3 AND 5 * sum(bad) > sum(n)
"""


def stream_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message gaps of over five minutes, which windowed output shows only as missing rows."""
    return drain_messages(spark, data_dir, start_silence_gaps)


ACTIVITY_GAPS_SQL = """
WITH times AS (SELECT DISTINCT epoch_us(publish_time) AS micros FROM sales_messages),
neighbours AS (SELECT lag(micros) OVER (ORDER BY micros) AS earlier, micros FROM times)
SELECT make_timestamp(earlier) AS gap_start, make_timestamp(micros) AS gap_end,
       (micros - earlier) / 1e6 AS gap_sec
FROM neighbours WHERE micros - earlier > 300000000
"""
