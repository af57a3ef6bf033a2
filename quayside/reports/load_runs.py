"""Load run reports built from the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    bround,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
)

from quayside.conventions import ARCHIVE, FAILED, SUCCESS
from quayside.functions.text import base_name, add_filename_timestamp
from quayside.functions.times import format_utc_time
from quayside.operators.audit_log import (
    LOADS_SQL,
    deduplicate_loads,
    failed,
    all_tables_loaded,
    is_successful_load,
    successful_runs,
    with_bucket_name,
)
from quayside.operators.joins import lookup_join
from quayside.sources.datasets import read_dataset


def get_latest_loads(load_log: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest audit rows by start time, using a per-partition top-N, not a full sort."""
    return load_log.orderBy(desc("started_at"), "run_id", "table_name").limit(limit)


def failed_runs(load_log: DataFrame) -> DataFrame:
    """Return each failed run's failed tables, first error and number of tables replaced."""
    failure = when(failed(), struct("completed_at", "table_name", "error_message"))
    return (
        deduplicate_loads(load_log, "status", "completed_at", "error_message")
        .groupBy("run_id")
        .agg(
            sort_array(collect_list(failure["table_name"])).alias("failed_tables"),
            F.min(failure).alias("first"),
            count_if(is_successful_load()).alias("tables_replaced"),
        )
        .filter("first IS NOT NULL")
        .selectExpr(
            "run_id",
            "failed_tables",
            "first.error_message AS first_error",
            "first.completed_at AS failed_at",
            "tables_replaced",
        )
    )


def run_summaries(load_log: DataFrame) -> DataFrame:
    """Return each run's outcome, total row count, wall-clock time and slowest table."""
    start_micros = unix_micros("started_at")
    end_micros = unix_micros("completed_at")
    wall_micros = (F.max(end_micros) - F.min(start_micros)).cast("decimal(20,0)")
    outcome = (
        when(bool_or(failed()), FAILED)
        .when(all_tables_loaded(), SUCCESS)
        .otherwise("INCOMPLETE")
    )
    return (
        deduplicate_loads(
            load_log, "status", "rows_loaded", "started_at", "completed_at"
        )
        .groupBy("run_id")
        .agg(
            outcome.alias("outcome"),
            coalesce(F.sum("rows_loaded"), lit(0)).alias("total_rows"),
            F.min("started_at").alias("started_at"),
            bround(wall_micros / 1_000_000, 2).cast("double").alias("wall_sec"),
            F.min(struct(start_micros - end_micros, "table_name"))["table_name"].alias(
                "slowest_table"
            ),
        )
    )


def plan_archive_moves(load_log: DataFrame) -> DataFrame:
    """Map each successful run's data files and marker file to archive paths in its bucket.

    A bucket's first run of the day keeps the original file names; later runs add their start time.
    """
    loads = with_bucket_name(load_log)
    run_key = ["bucket_name", "run_id"]
    runs = successful_runs(load_log)
    first_runs = runs.groupBy("bucket_name", "day").agg(
        F.min(struct("start", "run_id"))["run_id"].alias("first_run_id")
    )
    marker_uri = concat(lit("gs://"), "bucket_name", lit("/"), "triggered_by")
    sources = loads.select(
        *run_key, explode(array("gcs_uri", marker_uri)).alias("src")
    ).distinct()

    file_name = base_name("src")
    is_first_run = col("run_id") == col("first_run_id")
    archived_name = when(is_first_run, file_name).otherwise(
        add_filename_timestamp(file_name, format_utc_time("start"))
    )
    dest = concat_ws("/", lit(ARCHIVE), "day", archived_name)
    runs = lookup_join(runs, first_runs, ["bucket_name", "day"])
    return sources.join(runs, run_key).select(*run_key, "src", dest.alias("dest"))


def load_log_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the 100 most recent audit log rows."""
    return get_latest_loads(read_dataset(spark, data_dir, "load_log"))


LATEST_LOADS_SQL = """
SELECT * REPLACE (make_timestamp(epoch_us(started_at)) AS started_at,
                  make_timestamp(epoch_us(completed_at)) AS completed_at)
FROM load_log ORDER BY started_at DESC, run_id, table_name LIMIT 100
"""


def load_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed runs with their failed tables and first error."""
    return failed_runs(read_dataset(spark, data_dir, "load_log"))


FAILED_RUNS_SQL = f"""
WITH {LOADS_SQL}
SELECT run_id, list(table_name ORDER BY table_name) FILTER (status = 'FAILED') AS failed_tables,
       first(error_message ORDER BY completed_at, table_name) FILTER (status = 'FAILED')
           AS first_error,
       min(completed_at) FILTER (status = 'FAILED') AS failed_at,
       count(*) FILTER (status = 'SUCCESS') AS tables_replaced
FROM loads GROUP BY 1 HAVING failed_at IS NOT NULL
"""


def load_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one row per load run with its outcome, row count, wall-clock time and slowest table."""
    return run_summaries(read_dataset(spark, data_dir, "load_log"))


RUN_SUMMARIES_SQL = f"""
WITH {LOADS_SQL}
SELECT run_id,
       CASE WHEN bool_or(status = 'FAILED') THEN 'FAILED'
            WHEN count(*) FILTER (replaced_warehouse_table) = 4 THEN 'SUCCESS'
            ELSE 'INCOMPLETE' END AS outcome,
       coalesce(sum(rows_loaded), 0)::BIGINT AS total_rows, min(started_at) AS started_at,
       round_even((epoch_us(max(completed_at)) - epoch_us(min(started_at))) / 1e4, 0) / 100
           AS wall_sec,
       first(table_name ORDER BY epoch_us(started_at) - epoch_us(completed_at), table_name)
           AS slowest_table
FROM loads GROUP BY 1
"""


def archive_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive moves for each successful run, named to avoid overwriting other batches."""
    return plan_archive_moves(read_dataset(spark, data_dir, "load_log"))


ARCHIVE_MOVES_SQL = rf"""
WITH {LOADS_SQL},
runs AS (
    SELECT bucket_name, run_id, min(started_at) AS start,
           row_number() OVER (PARTITION BY bucket_name, start::DATE ORDER BY start, run_id) AS nth,
           list_distinct(flatten(list([gcs_uri, 'gs://' || bucket_name || '/' || triggered_by])))
               AS sources
    FROM loads GROUP BY 1, 2 HAVING count(*) FILTER (replaced_warehouse_table) = 4
),
moves AS (SELECT *, unnest(sources) AS src FROM runs)
SELECT bucket_name, run_id, src,
       'archive/' || start::DATE || '/' || regexp_replace(string_split(src, '/')[-1],
           '(?s)^(.+?)?(\.[^.]+)?$', '\1' || if(nth > 1, strftime(start, '_%H%M%S'), '') || '\2')
           AS dest
FROM moves
"""
