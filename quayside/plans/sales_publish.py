"""Publishing stored sales as messages, to backfill the streaming jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from quayside.functions.numbers import is_finite
from quayside.operators.messages import encode_sale, validate_messages
from quayside.operators.sales_lines import sales_rows
from quayside.sources.datasets import read_dataset
from quayside.sources.scratch import new_scratch_path
from quayside.sources.topics import publish


def to_messages(sales: DataFrame, publish_time: datetime) -> DataFrame:
    """Build one message per row with a finite amount, including `row_id` as an attribute.

    The message id is a hash of the file name and line number, so the deduplicating stream treats
    a backfill rerun with the same `publish_time` as a redelivery.
    """
    return sales.filter(is_finite("sales")).select(
        xxhash64("file_name", "line_no").alias("message_id"),
        encode_sale(col("product_name"), col("sales")).alias("payload"),
        lit(publish_time).alias("publish_time"),
        lit(publish_time).alias("delivered_at"),
        "row_id",
    )


def publish_sales(
    lines: DataFrame, topic: str, publish_time: datetime | None = None
) -> None:
    """Publish the sales parsed from export `lines` to `topic`; `publish_time` defaults to now."""
    publish(to_messages(sales_rows(lines), publish_time or datetime.now(UTC)), topic)


def publish_sales_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales exports as backfill messages and return the decoded messages."""
    topic = new_scratch_path(spark)
    publish_sales(read_dataset(spark, data_dir, "sales_csv_lines"), topic)
    return validate_messages(spark.read.parquet(topic)).select(
        "row_id", "payload", "product", "sales"
    )
