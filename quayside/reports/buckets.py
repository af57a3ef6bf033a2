"""Reports on drop folder and bucket contents, and on how the loader handles notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    max_by,
    octet_length,
    regexp_extract,
    size,
    split,
    substring_index,
    when,
)

from quayside.conventions import (
    DELETED,
    FINALIZED,
    LANDING_MARKER,
    MARKER_FILE,
    extract_name,
)
from quayside.operators.joins import lookup_join
from quayside.operators.notifications import object_exists, object_state
from quayside.operators.ordered import (
    max_before,
    top_n_per_group,
    with_running_aggregates,
)
from quayside.schemas import WAREHOUSE_TABLES
from quayside.sources.datasets import read_dataset


def build_folder_manifest(entries: DataFrame) -> DataFrame:
    """List each drop folder's present, missing and unexpected files, with its marker status."""
    is_top_level_file = ~col("is_dir") & (size(split("file_path", "/")) == 2)
    entries = entries.select(
        substring_index("file_path", "/", 1).alias("folder"),
        when(is_top_level_file, substring_index("file_path", "/", -1)).alias(
            "file_name"
        ),
        coalesce(octet_length("content"), lit(0)).cast("bigint").alias("size_bytes"),
    )
    folders = entries.groupBy("folder").agg(
        bool_or(col("file_name").eqNullSafe(MARKER_FILE)).alias("has_marker")
    )
    file_to_table = create_map(
        *(lit(x) for t in WAREHOUSE_TABLES for x in (extract_name(t), t))
    )
    expected = folders.select(
        "folder", explode(file_to_table).alias("file_name", "table_name")
    )
    present = entries.filter(col("file_name") != MARKER_FILE)
    files = present.join(expected, ["folder", "file_name"], "full")
    return lookup_join(files, folders, "folder").selectExpr(
        "folder",
        "file_name",
        "table_name",
        "table_name IS NOT NULL AS is_expected",
        "size_bytes IS NOT NULL AS is_present",
        "size_bytes",
        "has_marker",
    )


def classify_write_events(events: DataFrame) -> DataFrame:
    """Classify write events as IGNORE (non-marker), RUN (marker exists at delivery) or SKIP."""
    columns = ["event_id", "delivered_at", "bucket_name", "object_name"]
    deliveries = (
        events.filter(col("event_type") == FINALIZED).select(columns).distinct()
    )
    is_marker = col("object_name") == LANDING_MARKER

    state_changes = (
        events.filter(is_marker)
        .groupBy("bucket_name", col("event_time").alias("time"))
        .agg(F.max(object_state(LANDING_MARKER)).alias("state"))
    )
    marker_checks = deliveries.filter(is_marker).withColumn("time", col("delivered_at"))
    # State changes have a null event_id and nulls sort first, so they precede checks on time ties.
    timeline = with_running_aggregates(
        marker_checks.unionByName(state_changes, allowMissingColumns=True),
        ["bucket_name"],
        ["time", "event_id"],
        marker=max_before("state"),
    )
    decision = when(object_exists("marker"), "RUN").otherwise("SKIP")
    return (
        timeline.filter("event_id IS NOT NULL")
        .select(*columns, decision.alias("decision"))
        .unionByName(
            deliveries.filter(~is_marker).withColumn("decision", lit("IGNORE"))
        )
    )


def summarize_bucket_contents(events: DataFrame) -> DataFrame:
    """Summarize live objects by bucket and top-level prefix, based on bucket notifications.

    Only an object's two latest event timestamps are needed: it exists if the latest has no delete
    event, and was overwritten if the previous one has none either.
    """
    object_key = ["bucket_name", "object_name"]
    object_history = (
        events.filter(col("event_type").isin(FINALIZED, DELETED))
        .groupBy(*object_key, "event_time")
        .agg(
            bool_and(col("event_type") == FINALIZED).alias("is_write"),
            F.max("size_bytes").alias("size"),
        )
    )
    live_objects = (
        top_n_per_group(object_history, object_key, [desc("event_time")], 2)
        .filter("is_write")
        .groupBy(*object_key)
        .agg(
            F.min("place").alias("place"),
            count("*").alias("writes"),
            F.max("event_time").alias("written_at"),
            max_by("size", "event_time").alias("size"),
        )
        .filter("place = 1")
    )
    prefix = regexp_extract("object_name", r"\A([^/]*+)/", 1)
    return live_objects.groupBy("bucket_name", prefix.alias("area")).agg(
        count("*").alias("object_count"),
        coalesce(F.sum("size"), lit(0)).alias("total_bytes"),
        count_if(col("writes") > 1).alias("overwritten"),
        F.min("written_at").alias("oldest_write"),
    )


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List present and missing files per drop folder to show which batches are ready to upload."""
    return build_folder_manifest(read_dataset(spark, data_dir, "source_files"))


FOLDER_MANIFEST_SQL = """
WITH entries AS (SELECT *, string_split(file_path, '/') AS segments FROM source_files),
files AS (
    SELECT segments[1] AS folder, segments[2] AS file_name,
           coalesce(octet_length(content), 0) AS size_bytes
    FROM entries WHERE len(segments) = 2 AND NOT is_dir
),
tables AS (
    SELECT DISTINCT segments[1] AS folder,
           unnest(['customers', 'orders', 'order_items', 'products']) AS table_name
    FROM entries
),
expected AS (SELECT *, table_name || '.parquet' AS file_name FROM tables)
SELECT folder, file_name, table_name, table_name IS NOT NULL AS is_expected,
       size_bytes IS NOT NULL AS is_present, size_bytes,
       bool_or(file_name = 'complete.txt') OVER (PARTITION BY folder) AS has_marker
FROM files FULL JOIN expected USING (folder, file_name) QUALIFY file_name <> 'complete.txt'
"""


def trigger_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loader's decision for each notification to show what triggered its runs."""
    return classify_write_events(read_dataset(spark, data_dir, "bucket_events"))


LOADER_DECISIONS_SQL = """
SELECT d.event_id, make_timestamp(epoch_us(d.delivered_at)) AS delivered_at,
       d.bucket_name, d.object_name,
       CASE WHEN d.object_name <> 'landing/complete.txt' THEN 'IGNORE'
            WHEN first(e.event_type ORDER BY e.event_time DESC, e.event_type) = 'finalized'
            THEN 'RUN' ELSE 'SKIP' END AS decision
FROM bucket_events d LEFT JOIN bucket_events e
  ON e.bucket_name = d.bucket_name AND e.object_name = d.object_name
 AND e.event_type IN ('finalized', 'deleted') AND e.event_time <= d.delivered_at
WHERE d.event_type = 'finalized' GROUP BY 1, 2, 3, 4
"""


def bucket_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bucket contents to show files stuck in landing and overwritten archive copies."""
    return summarize_bucket_contents(read_dataset(spark, data_dir, "bucket_events"))


BUCKET_CONTENTS_SQL = """
WITH live_writes AS (
    SELECT *, max(event_time) FILTER (event_type = 'deleted')
                  OVER (PARTITION BY bucket_name, object_name) AS deleted_at
    FROM bucket_events
    QUALIFY event_type = 'finalized' AND coalesce(event_time > deleted_at, true)
),
objects AS (
    SELECT bucket_name, object_name, count(DISTINCT event_time) AS writes,
           make_timestamp(epoch_us(max(event_time))) AS written_at,
           first(size_bytes ORDER BY event_time DESC, size_bytes DESC NULLS LAST) AS size
    FROM live_writes GROUP BY 1, 2
)
SELECT bucket_name, if(contains(object_name, '/'), split_part(object_name, '/', 1), '') AS area,
       count(*) AS object_count, coalesce(sum(size), 0)::BIGINT AS total_bytes,
       count(*) FILTER (writes > 1) AS overwritten, min(written_at) AS oldest_write
FROM objects GROUP BY 1, 2
"""
