"""Backfill closed 60-second windows with late-arriving sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from quayside.functions.times import MINUTE, time_bucket_end, format_utc_timestamp
from quayside.operators.messages import VALIDATED_MESSAGES_SQL, finite_sales
from quayside.operators.reuse import cached, materialize
from quayside.schemas import Schema
from quayside.sources.datasets import read_dataset
from quayside.sources.partitioning import by_window_date
from quayside.sources.scratch import create_scratch_database
from quayside.sources.tables import Table

# `first_total` is the total at window close and never changes, which makes backfills idempotent.
CLOSED_WINDOW_SCHEMA: Schema = {
    "window_end": "string",
    "first_total": "double",
    "late_count": "bigint",
    "total_sales": "double",
}


def get_closed_window_table(spark: SparkSession, name: str) -> Table:
    """Return the table of closed windows, partitioned by date."""
    return Table(spark, name, CLOSED_WINDOW_SCHEMA, by_window_date())


def to_closed_windows(totals: DataFrame) -> DataFrame:
    """Convert `window_end` and `total_sales` rows to closed-window records with no late sales."""
    return totals.selectExpr(
        "window_end", "total_sales AS first_total", "0 AS late_count", "total_sales"
    )


def merge_late_sales(late_sales: DataFrame, table_name: str) -> None:
    """Upsert each affected window, setting its total to `first_total` plus its late sales.

    `late_sales` must contain all late sales to date for the affected windows. Only their date
    partitions are overwritten, and the merge is idempotent.
    """
    target = get_closed_window_table(late_sales.sparkSession, table_name)
    late_totals = materialize(
        _aggregate_by_window(late_sales).withColumnRenamed("total_sales", "late_sales")
    )
    with target.exclusively():
        existing = target.read(target.partitions_of(late_totals))
        merged = existing.join(late_totals, "window_end", "full").selectExpr(
            "window_end",
            "first_total",
            "coalesce(sale_count, late_count) AS late_count",
            "coalesce(coalesce(first_total, 0) + late_sales, total_sales) AS total_sales",
        )
        target.replace_partitions(merged)


def _aggregate_by_window(sales: DataFrame) -> DataFrame:
    return (
        sales.groupBy(time_bucket_end("publish_time", MINUTE).alias("window_end"))
        .agg(count("*").alias("sale_count"), F.sum("sales").alias("total_sales"))
        .withColumn("window_end", format_utc_timestamp("window_end"))
    )


def window_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 60-second window totals before and after backfilling late sales."""
    target = get_closed_window_table(
        spark, f"{create_scratch_database(spark)}.closed_windows"
    )
    is_late = col("delivered_at") >= time_bucket_end("publish_time", MINUTE)
    sales = finite_sales(read_dataset(spark, data_dir, "sales_messages"))
    with cached(
        sales.select("publish_time", "sales", is_late.alias("is_late"))
    ) as sales:
        target.replace_partitions(
            to_closed_windows(_aggregate_by_window(sales.filter("NOT is_late")))
        )
        merge_late_sales(sales.filter("is_late"), target.name)
    action = (
        when(col("first_total").isNull(), "INSERTED")
        .when(col("late_count") > 0, "UPDATED")
        .otherwise("UNCHANGED")
    )
    return target.read().withColumn("action", action)


CORRECTED_WINDOWS_SQL = f"""
WITH {VALIDATED_MESSAGES_SQL}
SELECT strftime(minute_end, '%Y-%m-%d %H:%M:%S') AS window_end,
       sum(sales) FILTER (delivered_at < minute_end) AS first_total,
       count(*) FILTER (delivered_at >= minute_end) AS late_count,
       sum(sales) AS total_sales,
       CASE WHEN first_total IS NULL THEN 'INSERTED'
            WHEN late_count > 0 THEN 'UPDATED' ELSE 'UNCHANGED' END AS action
FROM sales GROUP BY 1
"""
