"""Model table load duration as a fixed overhead plus a per-row cost, for capacity planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_r2, regr_slope, when

from quayside.functions.numbers import is_finite
from quayside.operators.audit_log import (
    LOADS_SQL,
    deduplicate_loads,
    is_successful_load,
)
from quayside.sources.datasets import read_dataset


def fit_load_durations(load_log: DataFrame) -> DataFrame:
    """Fit a least-squares regression of duration on row count per table. Undefined results are null."""
    y, x = "duration_sec", "rows_loaded"
    valid_loads = load_log.filter(
        is_successful_load() & col(x).isNotNull() & is_finite(y)
    )
    row_counts_vary = F.min(x) < F.max(x)
    durations_vary = F.min(y) < F.max(y)
    return (
        deduplicate_loads(valid_loads, x, y)
        .groupBy("table_name")
        .agg(
            count("*").alias("loads"),
            when(row_counts_vary, regr_intercept(y, x)).alias("base_sec"),
            when(row_counts_vary, regr_slope(y, x) * 1e6).alias("sec_per_million"),
            when(row_counts_vary & durations_vary, regr_r2(y, x)).alias("r2"),
        )
    )


def load_duration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's fixed and per-row load time, for capacity planning."""
    return fit_load_durations(read_dataset(spark, data_dir, "load_log"))


LOAD_DURATIONS_SQL = f"""
WITH {LOADS_SQL},
points AS (
    SELECT table_name, rows_loaded AS x, duration_sec AS y FROM loads
    WHERE status = 'SUCCESS' AND rows_loaded IS NOT NULL AND isfinite(duration_sec)
)
SELECT table_name, count(*) AS loads,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS base_sec,
       if(count(DISTINCT x) > 1, regr_slope(y, x) * 1e6, NULL) AS sec_per_million,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r2
FROM points GROUP BY 1
"""
