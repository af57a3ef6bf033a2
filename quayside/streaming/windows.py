"""Streaming aggregations that maintain sales totals per window, per product, or both.

Each job aggregates in Spark's state store and upserts the totals that a batch changed. Windows are
aligned to the epoch, and event time is `publish_time`. By default windows stay open indefinitely, so
no late sale is lost; a `lateness` such as "6 hours" closes older windows and evicts their state.
A sale that arrives after one of its windows has closed is written to `<table>_late`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, window
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import HOUR, MINUTE, time_bucket_end, format_utc_timestamp
from quayside.operators.joins import stream_lookup_join
from quayside.operators.messages import (
    VALIDATED_MESSAGES_SQL,
    finite_sales,
    validate_messages,
)
from quayside.operators.reuse import cached
from quayside.schemas import DEAD_LETTER_SCHEMA, WINDOW_TOTAL_SCHEMA, Schema
from quayside.sources.datasets import read_extract
from quayside.sources.partitioning import by_day, by_hour, by_window_date
from quayside.sources.tables import Table
from quayside.sources.upsert import upsert
from quayside.streaming.lateness import LatenessPolicy, window_ends
from quayside.streaming.routing import write_dead_letters
from quayside.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    StreamOptions,
    drain_messages,
    start_upsert_stream,
    make_upsert_writer,
)

NO_AMOUNT = "NO_AMOUNT"

_TOTALS_SCHEMA: Schema = {"sale_count": "bigint", "total_sales": "double"}
PRODUCT_WINDOW_SCHEMA: Schema = {
    "window_end": "timestamp",
    "product": "string",
} | _TOTALS_SCHEMA
SLIDING_WINDOW_SCHEMA: Schema = (
    {"window_end": "timestamp"} | _TOTALS_SCHEMA | {"max_sale": "double"}
)
CATEGORY_HOUR_SCHEMA: Schema = {
    "hour_start": "timestamp",
    "category": "string",
} | _TOTALS_SCHEMA
PRODUCT_TOTAL_SCHEMA: Schema = (
    {"product": "string"}
    | _TOTALS_SCHEMA
    | {"last_time": "timestamp", "last_sale": "double"}
)


def group_by_window(
    df: DataFrame,
    duration: str,
    lateness: str | None,
    by: Sequence[str] = (),
    slide: str | None = None,
) -> GroupedData:
    """Group by publish time `window` and the `by` columns, with a watermark if `lateness` is set."""
    return (
        LatenessPolicy(lateness)
        .limit(df)
        .groupBy(window("publish_time", duration, slide), *by)
    )


def start_windowed_sales(
    deliveries: DataFrame,
    table: str,
    lateness: str | None = None,
    strict: bool = False,
    with_counts: bool = False,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the sum of numeric `sales`, including non-finite values, per 60-second window.

    Payloads without a numeric `sales` go to `<table>_rejects`, or fail the stream if `strict` is
    set. `with_counts` adds a `sale_count` column to the table.
    """
    spark = deliveries.sparkSession
    schema = WINDOW_TOTAL_SCHEMA | ({"sale_count": "bigint"} if with_counts else {})
    target = Table(spark, table, schema, by_window_date())
    rejects_table = (
        None if strict else Table(spark, f"{table}_rejects", DEAD_LETTER_SCHEMA)
    )

    validated_df = validate_messages(deliveries, required=())
    sales = validated_df.filter("sales IS NOT NULL")
    totals = _aggregate_totals(group_by_window(sales, "60 seconds", lateness)).select(
        format_utc_timestamp("window.end").alias("window_end"), *_TOTALS_SCHEMA
    )
    rejected_df = validated_df.filter("sales IS NULL").select(
        "raw_message", coalesce("error", lit(NO_AMOUNT)).alias("error")
    )

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as df:
            write_dead_letters(
                df.filter("error IS NOT NULL"), rejects_table, batch.name
            )
            upsert(target, df.filter("error IS NULL"), ["window_end"])

    union_df = totals.unionByName(rejected_df, allowMissingColumns=True)
    time_keys = format_utc_timestamp(time_bucket_end("publish_time", MINUTE)), col(
        "window_end"
    )
    return LatenessPolicy(lateness).start(
        sales, union_df, time_keys, write_batch, target, options
    )


def start_product_windows(
    deliveries: DataFrame,
    table: str,
    lateness: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the count and sum of finite sales per product and 60-second window."""
    sales = finite_sales(deliveries)
    totals = _aggregate_totals(
        group_by_window(sales, "60 seconds", lateness, by=["product"])
    )
    totals = totals.withColumn("window_end", col("window.end"))
    # With a row per product and minute, daily partitions are too large to rewrite on every batch.
    target = Table(
        sales.sparkSession,
        table,
        PRODUCT_WINDOW_SCHEMA,
        by_hour("epoch_hour", "window_end"),
    )
    writer = make_upsert_writer(target, ["window_end", "product"])
    return LatenessPolicy(lateness).start(
        sales, totals, window_ends(MINUTE), writer, target, options
    )


def start_sliding_sales(
    deliveries: DataFrame,
    table: str,
    lateness: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the count, sum and max of finite sales in five-minute windows sliding every minute."""
    sales = finite_sales(deliveries)
    grouped = group_by_window(sales, "300 seconds", lateness, slide="60 seconds")
    totals = _aggregate_totals(grouped, "max(sales) AS max_sale")
    totals = totals.withColumn("window_end", col("window.end"))
    target = get_window_table(deliveries.sparkSession, table, SLIDING_WINDOW_SCHEMA)
    writer = make_upsert_writer(target, ["window_end"])
    return LatenessPolicy(lateness).start(
        sales, totals, window_ends(MINUTE), writer, target, options
    )


def start_category_sales(
    deliveries: DataFrame,
    table: str,
    products: DataFrame,
    lateness: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the count and sum of finite sales per hour and product category.

    `products` is read once, at startup. If several products share a name, the minimum category is
    used to avoid double counting. Sales of unknown products have a null category.
    """
    categories = products.groupBy(col("product_name").alias("product")).agg(
        F.min("category").alias("category")
    )
    sales = stream_lookup_join(finite_sales(deliveries), categories, "product")
    totals = _aggregate_totals(
        group_by_window(sales, "1 hour", lateness, by=["category"])
    )
    totals = totals.withColumn("hour_start", col("window.start"))
    target = get_window_table(
        deliveries.sparkSession, table, CATEGORY_HOUR_SCHEMA, time="hour_start"
    )
    writer = make_upsert_writer(target, ["hour_start", "category"])
    time_keys = window_ends(HOUR, "window.end")
    return LatenessPolicy(lateness).start(
        sales, totals, time_keys, writer, target, options
    )


def start_product_totals(
    deliveries: DataFrame, table: str, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each product's running total and its latest sale by event time, not arrival order."""
    latest_expr = "max(struct(publish_time AS last_time, sales AS last_sale)) AS latest"
    totals = _aggregate_totals(finite_sales(deliveries).groupBy("product"), latest_expr)
    target = Table(deliveries.sparkSession, table, PRODUCT_TOTAL_SCHEMA)
    flattened_df = totals.select("product", *_TOTALS_SCHEMA, "latest.*")
    return start_upsert_stream(flattened_df, target, ["product"], options)


def get_window_table(
    spark: SparkSession, name: str, schema: Schema, time: str = "window_end"
) -> Table:
    """Return a window table partitioned by day, so a batch rewrites only the affected partitions."""
    return Table(spark, name, schema, by_day("window_date", time))


def _aggregate_totals(grouped: GroupedData, *extra_exprs: str) -> DataFrame:
    return grouped.agg(
        *map(
            expr, ("count(*) AS sale_count", "sum(sales) AS total_sales", *extra_exprs)
        )
    )


def stream_windowed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals per 60-second window for all stored deliveries."""
    return drain_messages(spark, data_dir, start_windowed_sales).select(
        *WINDOW_TOTAL_SCHEMA
    )


WINDOW_TOTALS_SQL = f"""
WITH {VALIDATED_MESSAGES_SQL}
SELECT strftime(minute_end, '%Y-%m-%d %H:%M:%S') AS window_end, sum(sales) AS total_sales
FROM judged WHERE sales IS NOT NULL GROUP BY 1
"""


def stream_product_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals per product and 60-second window for all stored deliveries."""
    return drain_messages(spark, data_dir, start_product_windows).select(
        *PRODUCT_WINDOW_SCHEMA
    )


PRODUCT_WINDOWS_SQL = f"""
WITH {VALIDATED_MESSAGES_SQL}
SELECT minute_end AS window_end, product, count(*) AS sale_count, sum(sales) AS total_sales
FROM sales GROUP BY 1, 2
"""


def stream_sliding_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute sliding window aggregates for all stored deliveries."""
    return drain_messages(spark, data_dir, start_sliding_sales).select(
        *SLIDING_WINDOW_SCHEMA
    )


SLIDING_SALES_SQL = f"""
WITH {VALIDATED_MESSAGES_SQL},
spread AS (SELECT minute_end + to_minutes(unnest(range(5))) AS window_end, sales FROM sales)
SELECT window_end, count(*) AS sale_count, sum(sales) AS total_sales, max(sales) AS max_sale
FROM spread GROUP BY 1
"""


def stream_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly sales totals per category for all stored deliveries."""
    start_job = partial(
        start_category_sales, products=read_extract(spark, data_dir, "products")
    )
    return drain_messages(spark, data_dir, start_job).select(*CATEGORY_HOUR_SCHEMA)


CATEGORY_SALES_SQL = f"""
WITH {VALIDATED_MESSAGES_SQL},
categories AS (SELECT product_name, min(category) AS category FROM landing_products GROUP BY 1)
SELECT date_trunc('hour', publish_time) AS hour_start, category,
       count(*) AS sale_count, sum(sales) AS total_sales
FROM sales LEFT JOIN categories ON product = product_name GROUP BY 1, 2
"""
