"""Streams that ingest individual sales messages: as is, validated, or deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from quayside.errors import BadMessage
from quayside.operators.messages import (
    VALIDATED_MESSAGES_SQL,
    RAW_MESSAGE_SQL,
    filter_valid_messages,
    validate_messages,
    payload_digest,
)
from quayside.operators.reuse import cached
from quayside.schemas import (
    DEAD_LETTER_SCHEMA,
    STORED_MESSAGE_SCHEMA,
    STREAMED_SALE_SCHEMA,
)
from quayside.sources.datasets import stream_dataset
from quayside.sources.partitioning import by_day
from quayside.sources.scratch import create_scratch_database
from quayside.sources.tables import Table
from quayside.streaming.lateness import LatenessPolicy
from quayside.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    StreamOptions,
    drain_messages,
    start_stream,
)


def start_ingest(
    deliveries: DataFrame,
    table: str,
    strict: bool = False,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append every decodable delivery to `table`; missing fields become null.

    Other payloads go to `<table>_rejects`. With `strict`, they instead fail the stream before any
    row of their batch is written.
    """
    spark = deliveries.sparkSession
    target = Table(spark, table, STREAMED_SALE_SCHEMA)
    rejects_table = (
        None if strict else Table(spark, f"{table}_rejects", DEAD_LETTER_SCHEMA)
    )
    return start_routing(
        validate_messages(deliveries, required=()), target, rejects_table, options
    )


def start_dead_letter_split(
    deliveries: DataFrame,
    table: str,
    dead_letter_table: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append valid deliveries to `table`, and invalid ones with their error to `dead_letter_table`."""
    spark = deliveries.sparkSession
    target = Table(spark, table, STREAMED_SALE_SCHEMA)
    dead_letters = Table(spark, dead_letter_table, DEAD_LETTER_SCHEMA)
    return start_routing(validate_messages(deliveries), target, dead_letters, options)


def start_routing(
    validated_df: DataFrame,
    target: Table,
    dead_letters: Table | None,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Route each validated delivery to `target` or `dead_letters` exactly once, in a single pass."""

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as df:
            write_dead_letters(df.filter("error IS NOT NULL"), dead_letters, batch.name)
            target.append_once(df.filter("error IS NULL"), batch.name)

    projected_df = validated_df.selectExpr(
        "product",
        "sales",
        "error",
        "IF(error IS NULL, NULL, raw_message) AS raw_message",
    )
    return start_stream(projected_df, write_batch, target, options)


def write_dead_letters(
    invalid_df: DataFrame, dead_letters: Table | None, batch_name: str
) -> None:
    """Append invalid messages to `dead_letters`; if it is None, raise `BadMessage` on the first."""
    if dead_letters:
        dead_letters.append_once(invalid_df, batch_name)
    elif invalid_row := invalid_df.first():
        raise BadMessage(f"{invalid_row.error}: {invalid_row.raw_message}")


def get_message_table(spark: SparkSession, name: str) -> Table:
    """Return a table for messages and their IDs, partitioned by UTC publish date."""
    return Table(
        spark, name, STORED_MESSAGE_SCHEMA, by_day("publish_date", "publish_time")
    )


def start_deduplication(
    deliveries: DataFrame,
    table: str,
    lateness: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Deduplicate valid messages and append them to `table`.

    Deliveries are duplicates if their ID, publish time and payload bytes match. By default, state
    is retained indefinitely. Setting `lateness` to the broker's retention period, such as "7 days",
    bounds the state; older deliveries go to `<table>_late`.
    """
    messages = filter_valid_messages(deliveries).withColumn("digest", payload_digest())
    target = get_message_table(deliveries.sparkSession, table)
    policy = LatenessPolicy(lateness)

    def write_batch(batch: MicroBatch) -> None:
        target.append_once(batch.rows.filter("is_new"), batch.name)

    time_key = col("publish_time")
    deduplicated_df = _deduplicate_messages(policy.limit(messages))
    return policy.start(
        messages, deduplicated_df, (time_key, time_key), write_batch, target, options
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Emit one row per message per batch, with `is_new` true in the first batch that contains it.

    `dropDuplicates` would shuffle all copies of a message to one task, whereas an aggregation
    combines them map-side first. In a stream, `current_timestamp` is the batch timestamp, which
    stays the same on replay.
    """
    return (
        messages.withColumn("batch_time", current_timestamp())
        .groupBy("message_id", "publish_time", "digest", "product")
        .agg(
            F.max("sales").alias("sales"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deliveries into a sales table and return its rows."""
    return drain_messages(spark, data_dir, start_ingest)


INGESTED_SALES_SQL = f"""
WITH {VALIDATED_MESSAGES_SQL}
SELECT product, sales FROM judged WHERE is_object AND NOT is_mistyped
"""


def stream_dead_letter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all stored deliveries and return the valid and dead-letter rows, labeled by route."""
    database = create_scratch_database(spark)
    sales_table = f"{database}.streaming_sales"
    dead_letter_table = f"{database}.sales_dead_letter"
    deliveries = stream_dataset(spark, data_dir, "sales_messages")
    start_dead_letter_split(
        deliveries, sales_table, dead_letter_table
    ).awaitTermination()
    return (
        spark.table(sales_table)
        .selectExpr("'good' AS route", "*")
        .unionByName(
            spark.table(dead_letter_table).selectExpr("'bad' AS route", "*"),
            allowMissingColumns=True,
        )
    )


ROUTED_MESSAGES_SQL = f"""
WITH {VALIDATED_MESSAGES_SQL}
SELECT 'good' AS route, product, sales, NULL AS raw_message, error FROM judged WHERE error IS NULL
UNION ALL
SELECT 'bad', NULL, NULL, {RAW_MESSAGE_SQL}, error FROM judged WHERE error IS NOT NULL
"""


def stream_dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all stored deliveries and return one row per valid message."""
    return drain_messages(spark, data_dir, start_deduplication).select(
        *STORED_MESSAGE_SCHEMA
    )


DISTINCT_MESSAGES_SQL = f"""
WITH {VALIDATED_MESSAGES_SQL}
SELECT message_id, publish_time, product, sales
FROM judged WHERE error IS NULL
GROUP BY message_id, publish_time, payload, product, sales
"""
