"""Helpers for querying the audit log, which may contain duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, least

from quayside.conventions import FAILED, SUCCESS
from quayside.functions.text import bucket_of
from quayside.functions.times import utc_date
from quayside.schemas import WAREHOUSE_TABLES


def with_bucket_name(load_log: DataFrame) -> DataFrame:
    """Add `bucket_name`, which identifies the site a load ran for."""
    return load_log.withColumn("bucket_name", bucket_of("gcs_uri"))


def deduplicate_loads(load_log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per load, with `run_id`, `table_name` and the given columns."""
    return (
        with_bucket_name(load_log).select("run_id", "table_name", *columns).distinct()
    )


def is_successful_load() -> Column:
    """Check whether a load succeeded in overwriting its table."""
    return col("status") == SUCCESS


def failed() -> Column:
    """Check whether a load failed, leaving its table unchanged."""
    return col("status") == FAILED


def all_tables_loaded() -> Column:
    """Return an aggregate that checks whether every warehouse table has a successful load."""
    loaded_flags = (
        bool_or(is_successful_load() & (col("table_name") == name))
        for name in WAREHOUSE_TABLES
    )
    return least(*loaded_flags)


def successful_runs(load_log: DataFrame) -> DataFrame:
    """Return `bucket_name`, `run_id`, `start` and UTC `day` for runs that loaded every table."""
    return (
        with_bucket_name(load_log)
        .groupBy("bucket_name", "run_id")
        .agg(
            F.min("started_at").alias("start"), all_tables_loaded().alias("is_complete")
        )
        .filter("is_complete")
        .select("bucket_name", "run_id", "start", utc_date("start").alias("day"))
    )


# DuckDB: the `loads` CTE contains the deduplicated audit rows with their bucket name.
LOADS_SQL = """
loads AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(started_at)) AS started_at,
                               make_timestamp(epoch_us(completed_at)) AS completed_at),
           split_part(gcs_uri, '/', 3) AS bucket_name,
           status = 'SUCCESS' AND table_name IN ('customers', 'orders', 'order_items', 'products')
               AS replaced_warehouse_table
    FROM load_log
)"""
