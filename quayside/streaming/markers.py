"""Streams that check whether each landing marker had its files and triggered exactly one run.

A late notification can change an earlier result of any age, so these jobs store their event
history in a table, `<table>_seen`, rather than in the state store. After each batch they
re-evaluate only the markers that it can affect, within the batch's own buckets. Only date
partitions with a changed result are written.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.text import bucket_of
from quayside.functions.times import add_seconds, utc_midnight
from quayside.operators.joins import broadcast_if_small
from quayside.operators.notifications import (
    EXTRACT_OBJECTS,
    is_marker_write,
    check_marker_readiness,
    count_runs_per_marker,
    get_latest_events,
)
from quayside.operators.reuse import cached, materialize
from quayside.schemas import Schema
from quayside.sources.datasets import stream_dataset
from quayside.sources.partitioning import by_day, by_week
from quayside.sources.scratch import create_scratch_database
from quayside.sources.tables import Table
from quayside.sources.upsert import anti_join, upsert
from quayside.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    StreamOptions,
    start_stream,
)

# A load is attributed to a marker only if it starts within this many seconds after it.
RUN_START_TIMEOUT_SEC = 300

_MARKER_SCHEMA: Schema = {"bucket_name": "string", "marker_time": "timestamp"}
READINESS_SCHEMA: Schema = _MARKER_SCHEMA | {
    "missing_tables": "array<string>",
    "is_ready": "boolean",
}
RUN_MATCH_SCHEMA: Schema = _MARKER_SCHEMA | {
    "runs": "bigint",
    "wait_sec": "double",
    "outcome": "string",
}
_LANDING_EVENT_SCHEMA: Schema = {
    "bucket_name": "string",
    "object_name": "string",
    "event_type": "string",
    "event_time": "timestamp",
}
# A marker write (null `run_id`) or the start of a load.
_MARKER_OR_RUN_EVENT_SCHEMA: Schema = {
    "bucket_name": "string",
    "time": "timestamp",
    "run_id": "string",
}


class _LandingHistory:
    """The full landing event history, plus a snapshot that avoids rescanning older events.

    The snapshot, `<table>_settled`, holds the latest events before the cutoff `until`, a Monday that
    advances about once a week. Older history is read only when a batch has events before the cutoff.
    """

    def __init__(self, spark: SparkSession, table: str):
        self.seen = Table(
            spark, f"{table}_seen", _LANDING_EVENT_SCHEMA, by_week("event_time")
        )
        self._settled = Table(
            spark, f"{table}_settled", _LANDING_EVENT_SCHEMA | {"until": "date"}
        )

    def deciding(self, batch_df: DataFrame, first_week: date) -> DataFrame:
        """Return the events needed to evaluate markers from `first_week` onward.

        `first_week` is the earliest week in `batch_df`. The snapshot is refreshed if needed.
        """
        (cutoff,) = self._settled.read().agg(F.max("until")).first()
        if cutoff and cutoff > first_week:
            self._settle(
                self._settled.read().unionByName(batch_df, allowMissingColumns=True),
                cutoff,
            )
            return self._events(None)
        new_cutoff = first_week - timedelta(weeks=1)
        if cutoff is None or cutoff < new_cutoff:
            self._settle(self._events(cutoff), new_cutoff)
            cutoff = new_cutoff
        return self._events(cutoff)

    def _settle(self, events: DataFrame, cutoff: date) -> None:
        older_df = events.filter(col("event_time") < utc_midnight(cutoff))
        self._settled.replace(
            get_latest_events(older_df).withColumn("until", lit(cutoff))
        )

    def _events(self, cutoff: date | None) -> DataFrame:
        history_df = self.seen.spark.table(self.seen.name)
        if cutoff is None:
            return history_df
        recent_df = history_df.filter(col("week") >= cutoff)
        return recent_df.unionByName(self._settled.read(), allowMissingColumns=True)


def start_batch_readiness(
    events: DataFrame, table: str, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain one row per marker, listing the extracts that were missing when it was written."""
    spark = events.sparkSession
    target = Table(spark, table, READINESS_SCHEMA, by_day("marker_date", "marker_time"))
    history = _LandingHistory(spark, table)

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as df:
            history.seen.append_once(df, batch.name)
            (first_week,) = df.agg(F.min(by_week("event_time").value)).first()
            if first_week:
                history_df = _filter_to_batch_buckets(
                    history.deciding(df, first_week), df
                )
                _upsert_changed_results(
                    target, check_marker_readiness(history_df, utc_midnight(first_week))
                )

    landing_events = events.filter(
        is_marker_write() | col("object_name").isin(*EXTRACT_OBJECTS.values())
    )
    return start_stream(
        landing_events.select(*_LANDING_EVENT_SCHEMA), write_batch, target, options
    )


def start_trigger_run_match(
    events: DataFrame,
    audit_rows: DataFrame,
    table: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain one row per marker, recording whether it triggered zero, one or multiple runs."""
    spark = events.sparkSession
    target = Table(spark, table, RUN_MATCH_SCHEMA, by_day("marker_date", "marker_time"))
    history = Table(
        spark, f"{table}_seen", _MARKER_OR_RUN_EVENT_SCHEMA, by_week("time")
    )

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as df:
            history.append_once(df, batch.name)
            lookback_bounds = array(add_seconds("time", -RUN_START_TIMEOUT_SEC), "time")
            weeks = history.partitions_of(
                df.select(explode(lookback_bounds).alias("time"))
            )
            if not weeks:
                return
            weeks_to_read = {*weeks, *(week + timedelta(weeks=1) for week in weeks)}
            history_df = _filter_to_batch_buckets(history.read(weeks_to_read), df)
        marker_writes = history_df.filter("run_id IS NULL")
        runs = history_df.filter("run_id IS NOT NULL")
        run_counts = count_runs_per_marker(marker_writes, runs, RUN_START_TIMEOUT_SEC)
        _upsert_changed_results(
            target, run_counts.filter(by_week("marker_time").value.isin(weeks))
        )

    markers = events.filter(is_marker_write()).selectExpr(
        "bucket_name", "event_time AS time"
    )
    run_starts = audit_rows.select(
        bucket_of("gcs_uri").alias("bucket_name"),
        col("started_at").alias("time"),
        "run_id",
    )
    union_df = markers.unionByName(run_starts, allowMissingColumns=True)
    return start_stream(union_df, write_batch, target, options)


def _filter_to_batch_buckets(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    buckets_df = broadcast_if_small(batch_df.select("bucket_name").distinct())
    return history_df.join(buckets_df, "bucket_name", "left_semi")


def _upsert_changed_results(target: Table, results_df: DataFrame) -> None:
    """Upsert only the marker results that are new or have changed."""
    results_df = materialize(results_df)
    existing_df = target.read(target.partitions_of(results_df))
    upsert(
        target,
        materialize(anti_join(results_df, existing_df, target.columns)),
        [*_MARKER_SCHEMA],
    )


def stream_batch_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all four extracts were present when each marker was written."""
    table = f"{create_scratch_database(spark)}.batch_readiness"
    events = stream_dataset(spark, data_dir, "bucket_events")
    start_batch_readiness(events, table).awaitTermination()
    return spark.table(table).select(*READINESS_SCHEMA)


_MARKERS_SQL = """
markers AS (
    SELECT DISTINCT bucket_name, event_time AS dropped_at FROM bucket_events
    WHERE object_name = 'landing/complete.txt' AND event_type = 'finalized'
)"""

BATCH_READINESS_SQL = f"""
WITH {_MARKERS_SQL},
expected AS (
    SELECT *, unnest(['customers', 'order_items', 'orders', 'products']) AS name FROM markers
),
latest AS (
    SELECT x.bucket_name, dropped_at, name,
           first(event_type ORDER BY event_time DESC, event_type) AS event_type
    FROM expected x LEFT JOIN bucket_events e
      ON e.bucket_name = x.bucket_name AND object_name = 'landing/' || name || '.parquet'
     AND event_type IN ('finalized', 'deleted') AND event_time <= dropped_at
    GROUP BY 1, 2, 3
)
SELECT bucket_name, make_timestamp(epoch_us(dropped_at)) AS marker_time,
       coalesce(list(name ORDER BY name) FILTER (event_type IS DISTINCT FROM 'finalized'), [])
           AS missing_tables,
       bool_and(event_type IS NOT DISTINCT FROM 'finalized') AS is_ready
FROM latest GROUP BY 1, 2
"""


def stream_trigger_run_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs that followed each marker, to detect missed or duplicate runs."""
    table = f"{create_scratch_database(spark)}.trigger_runs"
    events = stream_dataset(spark, data_dir, "bucket_events")
    audit_rows = stream_dataset(spark, data_dir, "load_log")
    start_trigger_run_match(events, audit_rows, table).awaitTermination()
    return spark.table(table).select(*RUN_MATCH_SCHEMA)


RUNS_PER_MARKER_SQL = f"""
WITH {_MARKERS_SQL}
SELECT bucket_name, make_timestamp(epoch_us(dropped_at)) AS marker_time,
       count(DISTINCT run_id) AS runs,
       min(epoch_us(started_at) - epoch_us(dropped_at)) / 1e6 AS wait_sec,
       CASE count(DISTINCT run_id) WHEN 0 THEN 'MISSED' WHEN 1 THEN 'OK' ELSE 'DOUBLED' END
           AS outcome
FROM markers LEFT JOIN load_log
  ON split_part(gcs_uri, '/', 3) = bucket_name
 AND started_at >= dropped_at AND started_at < dropped_at + INTERVAL 300 SECOND
GROUP BY 1, 2
"""
