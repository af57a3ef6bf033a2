"""Reports on missing batches: load failure causes, days without loads and archive gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    when,
)

from quayside.conventions import ARCHIVE, BATCH_FILES, FINALIZED
from quayside.functions.times import parse_date, utc_date
from quayside.operators.audit_log import (
    LOADS_SQL,
    deduplicate_loads,
    failed,
    successful_runs,
    with_bucket_name,
)
from quayside.sources.datasets import read_dataset

# Captures an archive path's date, stem and extension, skipping the timestamp later batches add.
_ARCHIVE_PATH_PATTERN = (
    rf"\A{ARCHIVE}/([\d-]{{10}})/([a-z_]+?)(?:_\d{{6}}[\w-]*)?(\.[a-z]+)\z"
)


def error_causes(load_log: DataFrame) -> DataFrame:
    """Group failed loads by `cause`, the normalized error message.

    Normalization masks the file URI, table name and numbers, then deduplicates lines.
    """
    columns = ("bucket_name", "gcs_uri", "error_message", "completed_at")
    masked = replace("error_message", "gcs_uri", lit("<file>"))
    masked = regexp_replace(
        replace(masked, "table_name", lit("<table>")), r"\d+", "<n>"
    )
    cause = array_join(array_distinct(split(masked, "\n")), "\n")
    return (
        deduplicate_loads(load_log.filter(failed()), *columns)
        .groupBy(cause.alias("cause"))
        .agg(
            count("*").alias("failed_loads"),
            count_distinct("bucket_name").alias("sites"),
            F.min("completed_at").alias("first_seen"),
            F.max("completed_at").alias("last_seen"),
        )
    )


def find_missed_days(load_log: DataFrame) -> DataFrame:
    """Find ranges of UTC days after each site's first load on which it started no loads."""
    day = utc_date("started_at")
    max_log_date = load_log.agg(F.max(day)).scalar()
    # Each window partition has at most one row per day, regardless of the site's load count.
    next_load_date = lead("day").over(Window.partitionBy("bucket_name").orderBy("day"))
    last_missed = coalesce(date_sub("resumed_on", 1), max_log_date)
    return (
        with_bucket_name(load_log)
        .select("bucket_name", day.alias("day"))
        .distinct()
        .withColumn("resumed_on", next_load_date)
        .select(
            "bucket_name",
            date_add("day", 1).alias("first_missed"),
            datediff(last_missed, "day").alias("days_missed"),
            "resumed_on",
        )
        .filter("days_missed > 0")
    )


def find_archive_discrepancies(load_log: DataFrame, events: DataFrame) -> DataFrame:
    """Find files whose archive copies do not match the successful runs, per site and day.

    `verdict` is NOT_ARCHIVED if `writes < runs`, NOT_AUDITED if `writes > runs`, and OVERWRITTEN
    if they are equal but exceed `copies`, the number of distinct object names.
    """
    expected = (
        successful_runs(load_log)
        .groupBy("bucket_name", "day")
        .agg(count("*").alias("runs"))
        .withColumn("file_name", explode(lit([*BATCH_FILES])))
    )
    day, stem, suffix = (
        regexp_extract("object_name", _ARCHIVE_PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    observed = (
        events.filter(
            (col("event_type") == FINALIZED) & col("object_name").startswith(ARCHIVE)
        )
        .groupBy("bucket_name", "object_name")
        .agg(count_distinct("event_time").alias("writes"))
        .withColumns({"day": parse_date(day), "file_name": concat(stem, suffix)})
        .groupBy("bucket_name", "day", "file_name")
        .agg(F.sum("writes").alias("writes"), count("*").alias("copies"))
        .filter(col("day").isNotNull() & col("file_name").isin(*BATCH_FILES))
    )
    runs, writes = col("runs"), col("writes")
    discrepancy = (
        when(writes < runs, "NOT_ARCHIVED")
        .when(writes > runs, "NOT_AUDITED")
        .when(writes > col("copies"), "OVERWRITTEN")
    )
    return (
        expected.join(observed, ["bucket_name", "day", "file_name"], "full")
        .fillna(0)
        .withColumn("verdict", discrepancy)
        .filter("verdict IS NOT NULL")
    )


def load_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed loads by cause to distinguish site-specific failures from systemic ones."""
    return error_causes(read_dataset(spark, data_dir, "load_log"))


ERROR_CAUSES_SQL = f"""
WITH {LOADS_SQL},
masked AS (
    SELECT *, string_split(regexp_replace(
        replace(replace(error_message, gcs_uri, '<file>'), table_name, '<table>'),
        '[0-9]+', '<n>', 'g'), chr(10)) AS lines
    FROM loads WHERE status = 'FAILED'
)
SELECT array_to_string(list_filter(lines, lambda line, i: list_position(lines, line) = i), chr(10))
           AS cause,
       count(*) AS failed_loads, count(DISTINCT bucket_name) AS sites,
       min(completed_at) AS first_seen, max(completed_at) AS last_seen
FROM masked GROUP BY 1
"""


def site_missed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a site delivered no batch. These are not logged as failed loads."""
    return find_missed_days(read_dataset(spark, data_dir, "load_log"))


MISSED_DAYS_SQL = f"""
WITH {LOADS_SQL},
active AS (SELECT DISTINCT bucket_name, started_at::DATE AS resumed_on FROM loads),
calendar AS (
    SELECT bucket_name, unnest(generate_series(
        min(resumed_on), (SELECT max(resumed_on) FROM active), INTERVAL 1 DAY))::DATE AS day
    FROM active GROUP BY 1
)
SELECT calendar.bucket_name, min(day) AS first_missed, count(*)::INTEGER AS days_missed, resumed_on
FROM calendar ASOF LEFT JOIN active
  ON calendar.bucket_name = active.bucket_name AND day <= resumed_on
WHERE day IS DISTINCT FROM resumed_on GROUP BY 1, 4
"""


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that cannot be reloaded because archive copies are missing or overwritten."""
    load_log = read_dataset(spark, data_dir, "load_log")
    return find_archive_discrepancies(
        load_log, read_dataset(spark, data_dir, "bucket_events")
    )


ARCHIVE_DISCREPANCIES_SQL = rf"""
WITH {LOADS_SQL},
facts AS (
    SELECT bucket_name, min(started_at)::DATE AS day, unnest({list(BATCH_FILES)}) AS file_name,
           run_id
    FROM loads GROUP BY bucket_name, run_id HAVING count(*) FILTER (replaced_warehouse_table) = 4
    UNION BY NAME
    SELECT bucket_name, try_strptime(split_part(object_name, '/', 2), '%Y-%m-%d')::DATE AS day,
           regexp_replace(split_part(object_name, '/', 3), '_\d{{6}}[\w-]*\.', '.') AS file_name,
           object_name, event_time
    FROM bucket_events
    WHERE event_type = 'finalized' AND regexp_full_match(object_name, 'archive/.{{10}}/[^/]+')
)
SELECT bucket_name, day, file_name, count(run_id) AS runs, count(object_name) AS writes,
       count(DISTINCT object_name) AS copies,
       CASE WHEN writes < runs THEN 'NOT_ARCHIVED' WHEN writes > runs THEN 'NOT_AUDITED'
            WHEN writes > copies THEN 'OVERWRITTEN' END AS verdict
FROM facts WHERE day IS NOT NULL AND file_name IN {BATCH_FILES}
GROUP BY 1, 2, 3 HAVING verdict IS NOT NULL
"""
