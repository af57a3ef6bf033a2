"""Dead-letter and schema drift reports for diagnosing producer failures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, sha2, when

from quayside.functions.times import HOUR, time_bucket_start
from quayside.operators.messages import (
    JSON_TYPES,
    VALIDATED_MESSAGES_SQL,
    RAW_MESSAGE_SQL,
    filter_invalid_messages,
    validate_messages,
    payload_digest,
    explode_top_level_fields,
)
from quayside.operators.ordered import top_n_per_group
from quayside.sources.datasets import read_dataset


def count_hourly_errors(deliveries: DataFrame) -> DataFrame:
    """Count dead letters by hour and error, with their share of that hour's deliveries."""
    digest = when(col("error").isNotNull(), payload_digest())
    hourly_counts = (
        validate_messages(deliveries)
        .groupBy(time_bucket_start("publish_time", HOUR).alias("hour_start"), "error")
        .agg(
            count("*").alias("dead_letters"),
            count_distinct(digest).alias("distinct_payloads"),
            F.min("publish_time").alias("first_seen"),
        )
    )
    hour_total = F.sum("dead_letters").over(Window.partitionBy("hour_start"))
    shares = hourly_counts.withColumn("share", col("dead_letters") / hour_total)
    return shares.filter("error IS NOT NULL")


def sample_payloads_per_error(
    deliveries: DataFrame, sample_size: int = 20
) -> DataFrame:
    """Sample distinct payloads per error by lowest SHA-256 hash, regardless of frequency."""
    payloads = (
        filter_invalid_messages(deliveries)
        .groupBy("error", sha2("payload", 256).alias("payload_sha256"), "raw_message")
        .agg(count("*").alias("deliveries"))
    )
    return top_n_per_group(payloads, ["error"], ["payload_sha256"], sample_size).drop(
        "place"
    )


def profile_payload_fields(deliveries: DataFrame) -> DataFrame:
    """Profile each top-level field and JSON type, flagging whether the schema declares it."""
    is_declared = lit(False)
    for name, json_type in JSON_TYPES.items():
        is_declared |= (col("field_name") == name) & col("json_type").isin(
            json_type, "null"
        )
    return (
        explode_top_level_fields(deliveries)
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("deliveries"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
        .withColumn("is_declared", is_declared)
    )


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dead letters by hour and error to show when and how producers failed."""
    return count_hourly_errors(read_dataset(spark, data_dir, "sales_messages"))


HOURLY_ERRORS_SQL = f"""
WITH {VALIDATED_MESSAGES_SQL}
SELECT date_trunc('hour', publish_time) AS hour_start, error, count(*) AS dead_letters,
       count(DISTINCT payload) AS distinct_payloads, min(publish_time) AS first_seen,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM judged GROUP BY 1, 2 QUALIFY error IS NOT NULL
"""


def dead_letter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 20 distinct payloads per error for manual review."""
    return sample_payloads_per_error(read_dataset(spark, data_dir, "sales_messages"))


ERROR_SAMPLE_SQL = f"""
WITH {VALIDATED_MESSAGES_SQL},
payloads AS (
    SELECT error, payload, count(*) AS deliveries FROM judged WHERE error IS NOT NULL GROUP BY 1, 2
)
SELECT error, sha256(payload) AS payload_sha256, {RAW_MESSAGE_SQL} AS raw_message, deliveries
FROM payloads QUALIFY row_number() OVER (PARTITION BY error ORDER BY sha256(payload)) <= 20
"""


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed payload fields and types with the two declared in the schema."""
    return profile_payload_fields(read_dataset(spark, data_dir, "sales_messages"))


FIELD_USAGE_SQL = f"""
WITH {VALIDATED_MESSAGES_SQL},
listed AS (SELECT *, unnest(list_distinct(keys)) AS field_name FROM judged WHERE is_object),
fields AS (SELECT *, lower(types[list_position(keys, field_name)]) AS kind FROM listed)
SELECT field_name,
       CASE WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            WHEN kind = 'varchar' THEN 'string' ELSE kind END AS json_type,
       count(*) AS deliveries, min(publish_time) AS first_seen, max(publish_time) AS last_seen,
       field_name || ' ' || json_type
           IN ('product string', 'product null', 'sales number', 'sales null') AS is_declared
FROM fields GROUP BY 1, 2
"""
