"""Load health reports from the audit log: table freshness, outages and volume anomalies per site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from quayside.functions.times import HOUR, seconds_between
from quayside.operators.audit_log import (
    LOADS_SQL,
    deduplicate_loads,
    failed,
    is_successful_load,
    with_bucket_name,
)
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import (
    sum_before,
    with_running_aggregates,
    with_trailing_aggregates,
)
from quayside.sources.datasets import read_dataset

_SITE_TABLE_KEY = ["bucket_name", "table_name"]
_LOAD_ORDER = ["started_at", "run_id"]


def table_freshness(load_log: DataFrame) -> DataFrame:
    """Return the latest successful load per site and table, flagging sites with mixed runs."""
    successful_load = when(
        is_successful_load(), struct("completed_at", "run_id", "rows_loaded")
    )
    latest_loads = (
        with_bucket_name(load_log)
        .groupBy(*_SITE_TABLE_KEY)
        .agg(F.max(successful_load).alias("current"))
    )
    sites = latest_loads.groupBy("bucket_name").agg(
        expr("min(current.run_id) IS DISTINCT FROM max(current.run_id) AS is_mixed")
    )
    max_completed_at = load_log.agg(F.max("completed_at")).scalar()
    return lookup_join(latest_loads, sites, "bucket_name").select(
        *_SITE_TABLE_KEY,
        "current.run_id",
        col("current.completed_at").alias("loaded_at"),
        "current.rows_loaded",
        (seconds_between("current.completed_at", max_completed_at) / HOUR).alias(
            "age_hours"
        ),
        "is_mixed",
    )


def outages(load_log: DataFrame) -> DataFrame:
    """Group consecutive failed loads per site and table into outages, with their recovery times."""
    finished_loads = load_log.filter(is_successful_load() | failed())
    loads = deduplicate_loads(
        finished_loads, "bucket_name", "status", "started_at", "completed_at"
    )
    # Gaps and islands: an outage's failures and its recovery share the same prior success count.
    loads_with_group_id = with_running_aggregates(
        loads,
        _SITE_TABLE_KEY,
        _LOAD_ORDER,
        stretch=sum_before(is_successful_load().cast("int")),
    )
    return (
        loads_with_group_id.groupBy(*_SITE_TABLE_KEY, "stretch")
        .agg(
            F.min(struct(*_LOAD_ORDER)).alias("first"),
            count_if(failed()).alias("failed_loads"),
            F.max(when(is_successful_load(), col("completed_at"))).alias(
                "recovered_at"
            ),
        )
        .filter("failed_loads > 0")
        .select(
            *_SITE_TABLE_KEY,
            col("first.run_id").alias("first_run_id"),
            col("first.started_at").alias("began_at"),
            "failed_loads",
            "recovered_at",
            seconds_between("first.started_at", "recovered_at").alias("outage_sec"),
        )
    )


def volume_anomalies(load_log: DataFrame, history: int = 7) -> DataFrame:
    """Return successful loads whose row count is under half or over twice the trailing median."""
    successful_loads = load_log.filter(
        is_successful_load() & col("rows_loaded").isNotNull()
    )
    loads = deduplicate_loads(
        successful_loads, "bucket_name", "rows_loaded", "started_at"
    )
    numbered_loads = with_running_aggregates(
        loads, _SITE_TABLE_KEY, _LOAD_ORDER, position=sum_before(lit(1))
    )
    loads_with_history = with_trailing_aggregates(
        numbered_loads,
        _SITE_TABLE_KEY,
        "position",
        history,
        earlier=collect_list("rows_loaded"),
    )
    row_count, median_count = (
        col(name).cast("decimal(20,0)") for name in ("rows_loaded", "usual_rows")
    )
    return (
        loads_with_history.filter(col("position") >= history)
        .withColumn("usual_rows", get(sort_array("earlier"), history // 2))
        .withColumn(
            "verdict",
            when(2 * row_count < median_count, "DROP").when(
                row_count > 2 * median_count, "SURGE"
            ),
        )
        .filter("verdict IS NOT NULL")
        .select(
            "run_id",
            "table_name",
            "bucket_name",
            "rows_loaded",
            "usual_rows",
            "verdict",
        )
    )


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of each site's tables and whether they were loaded by different runs."""
    return table_freshness(read_dataset(spark, data_dir, "load_log"))


TABLE_FRESHNESS_SQL = f"""
WITH {LOADS_SQL},
latest AS (
    SELECT * FROM loads WHERE status = 'SUCCESS'
    QUALIFY row_number() OVER (
        PARTITION BY bucket_name, table_name ORDER BY completed_at DESC, run_id DESC) = 1
)
SELECT bucket_name, table_name, run_id, completed_at AS loaded_at, rows_loaded,
       (epoch_us((SELECT max(completed_at) FROM loads)) - epoch_us(completed_at)) / 3.6e9 age_hours,
       count(DISTINCT run_id) OVER (PARTITION BY bucket_name) > 1 AS is_mixed
FROM (SELECT DISTINCT bucket_name, table_name FROM loads)
LEFT JOIN latest USING (bucket_name, table_name)
"""


def load_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's outages (consecutive failed loads) and time to recovery."""
    return outages(read_dataset(spark, data_dir, "load_log"))


OUTAGES_SQL = f"""
WITH {LOADS_SQL},
numbered AS (
    SELECT *, row_number() OVER history AS n, lag(status) OVER history AS previous,
           count(*) OVER (PARTITION BY bucket_name, table_name) AS total
    FROM loads WHERE status IN ('SUCCESS', 'FAILED')
    WINDOW history AS (PARTITION BY bucket_name, table_name ORDER BY started_at, run_id)
)
SELECT bucket_name, table_name, run_id AS first_run_id, started_at AS began_at,
       coalesce(lead(n) OVER turns, total + 1) - n AS failed_loads,
       lead(completed_at) OVER turns AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS outage_sec
FROM numbered WHERE status IS DISTINCT FROM previous
WINDOW turns AS (PARTITION BY bucket_name, table_name ORDER BY n)
QUALIFY status = 'FAILED'
"""


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successful loads that overwrote a table with an unusually low or high row count."""
    return volume_anomalies(read_dataset(spark, data_dir, "load_log"))


VOLUME_ANOMALIES_SQL = f"""
WITH {LOADS_SQL}
SELECT run_id, table_name, bucket_name, rows_loaded,
       quantile_disc(rows_loaded, 0.5) OVER recent AS usual_rows,
       CASE WHEN 2 * rows_loaded::HUGEINT < usual_rows THEN 'DROP'
            WHEN rows_loaded > 2 * usual_rows::HUGEINT THEN 'SURGE' END AS verdict
FROM loads WHERE status = 'SUCCESS' AND rows_loaded IS NOT NULL
WINDOW recent AS (PARTITION BY bucket_name, table_name ORDER BY started_at, run_id
                  ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 7 AND verdict IS NOT NULL
"""
