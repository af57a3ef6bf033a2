"""Append-only 60-second window totals, for consumers that cannot handle updates.

Spark's built-in watermark silently drops late rows. This job stores open windows in a small state
table instead, so it can route late sales to a table for `plans.window_backfill` to merge.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import MINUTE, time_bucket_end, format_utc_timestamp
from quayside.operators.messages import finite_sales
from quayside.operators.reuse import cached, materialize
from quayside.plans.window_backfill import to_closed_windows, get_closed_window_table
from quayside.schemas import LATE_SALE_SCHEMA, Schema
from quayside.sources.tables import Table
from quayside.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    StreamOptions,
    start_stream,
)

OPEN_WINDOW_SCHEMA: Schema = {
    "after_batch": "bigint",
    "closes_at": "timestamp",
    "total_sales": "double",
    "newest_sale": "timestamp",
}


def start_closing_windows(
    deliveries: DataFrame,
    table: str,
    late_table: str,
    lateness_sec: int = 0,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each window's total of finite sales to `table` exactly once, and never update it.

    A window closes in the batch where the watermark (latest publish time minus `lateness_sec`)
    reaches its end. Sales that arrive for it in a later batch go to `late_table`. Open windows are
    stored in `<table>_open`, so at any time every sale is in exactly one of the three tables.
    """
    if lateness_sec < 0:
        raise ValueError("lateness_sec must not be negative")
    spark = deliveries.sparkSession
    closed_table = get_closed_window_table(spark, table)
    late_sales_table = Table(spark, late_table, LATE_SALE_SCHEMA)
    state_table = Table(spark, f"{table}_open", OPEN_WINDOW_SCHEMA)

    def write_batch(batch: MicroBatch) -> None:
        # The previous batch's state is kept alongside the new state so the batch can be replayed.
        previous_state_df = state_table.read().filter(
            col("after_batch") == batch.number - 1
        )
        is_late = _is_closed(previous_state_df, lateness_sec)
        with cached(batch.rows) as sales_df:
            late_sales_table.append_once(sales_df.filter(is_late), batch.name)
            windows_df = materialize(
                _merge_sales_into_windows(previous_state_df, sales_df.filter(~is_late))
            )
        is_closed = _is_closed(windows_df, lateness_sec)
        closed_df = windows_df.filter(is_closed).withColumn(
            "window_end", format_utc_timestamp("closes_at")
        )
        closed_table.append_once(to_closed_windows(closed_df), batch.name)
        open_df = windows_df.filter(~is_closed).withColumn(
            "after_batch", lit(batch.number)
        )
        state_table.replace(previous_state_df.unionByName(open_df))

    sales_df = finite_sales(deliveries).withColumn(
        "closes_at", time_bucket_end("publish_time", MINUTE)
    )
    return start_stream(sales_df, write_batch, closed_table, options)


def get_open_windows(state_df: DataFrame) -> DataFrame:
    """Return the currently open windows from the `<table>_open` state table."""
    latest_batch = state_df.agg(F.max("after_batch")).scalar()
    return state_df.filter(col("after_batch") == latest_batch).select(
        format_utc_timestamp("closes_at").alias("window_end"), "total_sales"
    )


def _merge_sales_into_windows(state_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    new_sales_df = sales_df.selectExpr(
        "closes_at", "sales AS total_sales", "publish_time AS newest_sale"
    )
    return (
        state_df.drop("after_batch")
        .unionByName(new_sales_df)
        .groupBy("closes_at")
        .agg(
            F.sum("total_sales").alias("total_sales"),
            F.max("newest_sale").alias("newest_sale"),
        )
    )


def _is_closed(windows_df: DataFrame, lateness_sec: int) -> Column:
    """Build a predicate for whether the watermark has reached `closes_at`. The latest sale's window
    is always open, so the open windows always contain the maximum event time."""
    (max_event_time,) = windows_df.agg(unix_seconds(F.max("newest_sale"))).first()
    if max_event_time is None:
        return lit(False)
    return unix_seconds("closes_at") <= max_event_time - lateness_sec
