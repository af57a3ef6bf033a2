"""Reports on duplicate messages, rows and files, and how much they inflate append-only tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    octet_length,
    sha2,
    size,
    split,
    struct,
)

from quayside.conventions import ARCHIVE, MARKER_FILE
from quayside.functions.numbers import finite_or_null, finite_sum
from quayside.functions.text import base_name
from quayside.functions.times import HOUR, time_bucket_start
from quayside.operators.joins import lookup_join
from quayside.operators.messages import (
    VALIDATED_MESSAGES_SQL,
    filter_valid_messages,
    payload_digest,
)
from quayside.operators.reuse import materialize
from quayside.operators.sales_lines import SALES_ROWS_SQL, sales_rows
from quayside.sources.datasets import read_dataset


def count_hourly_redeliveries(messages: DataFrame) -> DataFrame:
    """Count distinct valid messages and redeliveries per publish hour, with the sales of each."""
    per_message = messages.groupBy(
        "message_id", "publish_time", payload_digest(), "sales"
    ).agg((count("*") - 1).alias("repeats"))
    amount = coalesce(finite_or_null("sales"), lit(0.0))
    return per_message.groupBy(
        time_bucket_start("publish_time", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("messages"),
        F.sum("repeats").alias("redeliveries"),
        F.sum(amount).alias("true_sales"),
        F.sum(amount * col("repeats")).alias("excess_sales"),
    )


def find_resent_rows(sales: DataFrame) -> DataFrame:
    """Return each `row_id` exported more than once, with the sales of its superseded copies."""
    per_row_id = sales.groupBy("row_id").agg(
        count("*").alias("copies"),
        F.min("file_name").alias("first_file"),
        F.max(struct("file_name", "line_no", "sales")).alias("last"),
        (F.min("sales") != F.max("sales")).alias("is_corrected"),
        finite_sum("sales").alias("appended"),
    )
    latest_amount = coalesce(finite_or_null("last.sales"), lit(0.0))
    return per_row_id.filter("copies > 1").select(
        "row_id",
        "copies",
        "first_file",
        col("last.file_name").alias("last_file"),
        "is_corrected",
        (col("appended") - latest_amount).alias("excess_sales"),
    )


def find_already_archived_files(entries: DataFrame) -> DataFrame:
    """Return non-empty pending files whose content hash matches a file in their folder's archive."""
    segments = split("file_path", "/")
    has_content = ~col("is_dir") & (octet_length("content") > 0)
    file_hashes = materialize(
        entries.filter(has_content & (base_name("file_path") != MARKER_FILE)).select(
            "file_path",
            segments[0].alias("folder"),
            sha2("content", 256).alias("sha256"),
        )
    )
    archived_hashes = (
        file_hashes.filter((size(segments) > 2) & (get(segments, 1) == ARCHIVE))
        .groupBy("folder", "sha256")
        .agg(
            count("*").alias("archived_copies"), F.max("file_path").alias("latest_copy")
        )
    )
    return lookup_join(
        file_hashes.filter(size(segments) == 2),
        archived_hashes,
        ["folder", "sha256"],
        "inner",
    )


def redelivery_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much redeliveries inflate hourly sales, to help decide whether to deduplicate."""
    return count_hourly_redeliveries(
        filter_valid_messages(read_dataset(spark, data_dir, "sales_messages"))
    )


HOURLY_REDELIVERIES_SQL = f"""
WITH {VALIDATED_MESSAGES_SQL},
numbered AS (
    SELECT publish_time, if(isfinite(sales), sales, 0) AS amount,
           row_number() OVER (PARTITION BY message_id, publish_time, payload) > 1 AS is_repeat
    FROM judged WHERE error IS NULL
)
SELECT date_trunc('hour', publish_time) AS hour_start, count(*) FILTER (NOT is_repeat) AS messages,
       count(*) FILTER (is_repeat) AS redeliveries, sum(if(is_repeat, 0, amount)) AS true_sales,
       sum(if(is_repeat, amount, 0)) AS excess_sales
FROM numbered GROUP BY 1
"""


def csv_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report re-exported sales rows and the amount an append-only load overcounts."""
    return find_resent_rows(
        sales_rows(read_dataset(spark, data_dir, "sales_csv_lines"))
    )


RESENT_ROWS_SQL = f"""
WITH {SALES_ROWS_SQL},
aged AS (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY file_name DESC, line_no DESC) AS age
    FROM sales_rows
)
SELECT row_id, count(*) AS copies, min(file_name) AS first_file, max(file_name) AS last_file,
       count(DISTINCT sales) > 1 AS is_corrected,
       coalesce(sum(sales) FILTER (age > 1 AND isfinite(sales)), 0) AS excess_sales
FROM aged GROUP BY 1 HAVING copies > 1
"""


def drop_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drop folder files that duplicate an archived file, such as a resent stale export."""
    return find_already_archived_files(read_dataset(spark, data_dir, "source_files"))


ALREADY_ARCHIVED_FILES_SQL = """
WITH files AS (
    SELECT file_path, content, string_split(file_path, '/') AS segments FROM source_files
    WHERE NOT is_dir AND octet_length(content) > 0 AND segments[-1] <> 'complete.txt'
)
SELECT waiting.file_path, waiting.segments[1] AS folder, sha256(waiting.content) AS sha256,
       count(*) AS archived_copies, max(archived.file_path) AS latest_copy
FROM files waiting JOIN files archived
  ON archived.content = waiting.content AND archived.segments[1] = waiting.segments[1]
WHERE len(waiting.segments) = 2 AND len(archived.segments) > 2 AND archived.segments[2] = 'archive'
GROUP BY 1, 2, 3
"""
