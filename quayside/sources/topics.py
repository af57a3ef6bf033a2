"""Read and write message topics as `schemas.DELIVERY_SCHEMA` rows.

A topic is either a folder of Parquet files, which needs no broker, or `kafka://<servers>/<name>`,
which needs Spark's `spark-sql-kafka` package on the classpath.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    shiftleft,
    struct,
    timestamp_micros,
    unix_micros,
)

from quayside.schemas import DELIVERY_SCHEMA, to_ddl
from quayside.sources.file_streams import build_file_stream_reader

_KAFKA_PREFIX = "kafka://"


def subscribe(spark: SparkSession, topic: str, **reader_options: object) -> DataFrame:
    """Stream a topic's deliveries, starting from the earliest retained message.

    Options such as `maxBytesPerTrigger` (folders) or `maxOffsetsPerTrigger` (Kafka) limit the
    micro-batch size when processing a backlog.
    """
    if topic.startswith(_KAFKA_PREFIX):
        name, options = _parse_kafka_address(topic)
        options |= {
            "subscribe": name,
            "startingOffsets": "earliest",
            "includeHeaders": True,
        }
        options |= reader_options
        return from_kafka(spark.readStream.format("kafka").options(**options).load())
    return (
        build_file_stream_reader(spark, **reader_options)
        .schema(to_ddl(DELIVERY_SCHEMA))
        .parquet(topic)
    )


def publish(deliveries: DataFrame, topic: str) -> None:
    """Publish deliveries to a topic.

    Folder topics keep extra columns as attributes. Kafka receives only the output of `to_kafka`.
    """
    if topic.startswith(_KAFKA_PREFIX):
        name, options = _parse_kafka_address(topic)
        to_kafka(deliveries).write.format("kafka").options(topic=name, **options).save()
    else:
        deliveries.write.mode("append").parquet(topic)


def to_kafka(deliveries: DataFrame) -> DataFrame:
    """Convert deliveries to Kafka records, with the message ID and publish time as headers."""
    header_values = {
        "message_id": col("message_id"),
        "publish_micros": unix_micros("publish_time"),
    }
    headers = (
        struct(
            lit(key).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for key, value in header_values.items()
    )
    return deliveries.select(
        col("payload").alias("value"), array(*headers).alias("headers")
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to deliveries. If the `to_kafka` headers are missing, the message ID is
    derived from the partition and offset, and the record timestamp is used as the publish time.
    """

    def get_header(key: str) -> Column:
        header = get(F.filter("headers", lambda entry: entry["key"] == key), 0)
        return header["value"].cast("string").try_cast("bigint")

    fallback_id = shiftleft(col("partition").cast("bigint"), 48) + col("offset")
    return kafka_df.select(
        coalesce(get_header("message_id"), fallback_id).alias("message_id"),
        coalesce("value", lit(b"")).alias("payload"),
        coalesce(timestamp_micros(get_header("publish_micros")), "timestamp").alias(
            "publish_time"
        ),
        current_timestamp().alias("delivered_at"),
    )


def _parse_kafka_address(topic: str) -> tuple[str, dict]:
    servers, _, name = topic.removeprefix(_KAFKA_PREFIX).partition("/")
    return name, {"kafka.bootstrap.servers": servers}
