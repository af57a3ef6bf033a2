"""Reconstruct point-in-time bucket state from object notifications.

Each query makes a single ordered pass over the events and query timestamps together. This avoids
range joins, so the cost stays linear in the number of events, even for a busy bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    pmod,
    session_window,
    size,
    unix_micros,
    when,
)

from quayside.conventions import (
    DELETED,
    FINALIZED,
    LANDING,
    LANDING_MARKER,
    extract_name,
)
from quayside.functions.times import add_seconds, seconds_between
from quayside.operators.ordered import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from quayside.schemas import WAREHOUSE_TABLES

EXTRACT_OBJECTS = {
    table: f"{LANDING}/{extract_name(table)}" for table in sorted(WAREHOUSE_TABLES)
}


def is_marker_write() -> Column:
    """Check whether an event is a write of the landing marker."""
    return (col("object_name") == LANDING_MARKER) & (col("event_type") == FINALIZED)


def object_state(object_name: str) -> Column:
    """Encode the object's writes and deletions as a sort key whose maximum is the current state.

    The latest event sorts highest, with deletions winning ties. Null for all other events.
    """
    delete_flag = when(col("event_type") == FINALIZED, 0).when(
        col("event_type") == DELETED, 1
    )
    return when(
        col("object_name") == object_name, unix_micros("event_time") * 2 + delete_flag
    )


def object_exists(state: Column | str) -> Column:
    """Check whether the maximum `object_state` encodes a write; false for null."""
    return pmod(state, lit(2)).eqNullSafe(0)


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event per object and event type, which is enough to derive later state."""
    latest_time = F.max("event_time").alias("event_time")
    return events.groupBy("bucket_name", "object_name", "event_type").agg(latest_time)


def check_marker_readiness(events: DataFrame, since: Column | None = None) -> DataFrame:
    """List the tables whose extracts were missing from the landing folder at each marker write.

    If `since` is given, only markers at or after it are checked, and all earlier events are
    aggregated into one row per bucket before the shuffle.
    """
    time = col("event_time")
    should_check = is_marker_write()
    if since is not None:
        time, should_check = greatest(time, since), should_check & (time >= since)
    timeline = events.groupBy("bucket_name", time.alias("marker_time")).agg(
        bool_or(should_check).alias("is_judged"),
        *(
            F.max(object_state(name)).alias(table)
            for table, name in EXTRACT_OBJECTS.items()
        ),
    )
    previous_states = {
        f"earlier_{table}": max_before(table) for table in EXTRACT_OBJECTS
    }
    missing_tables = [
        when(~object_exists(coalesce(table, f"earlier_{table}")), table)
        for table in EXTRACT_OBJECTS
    ]
    return (
        with_running_aggregates(
            timeline, ["bucket_name"], ["marker_time"], **previous_states
        )
        .filter("is_judged")
        .withColumn("missing_tables", array_compact(array(*missing_tables)))
        .withColumn("is_ready", size("missing_tables") == 0)
        .select("bucket_name", "marker_time", "missing_tables", "is_ready")
    )


def count_runs_per_marker(
    markers: DataFrame, load_starts: DataFrame, within_sec: int
) -> DataFrame:
    """Count runs that started a load within `within_sec` after each marker, and the wait time.

    `markers` has `bucket_name` and `time`; `load_starts` also has `run_id`. A run matches markers
    in the `within_sec` interval ending at each of its load starts. Overlapping intervals are merged
    per run, so the number of intervals covering a marker equals its distinct run count.
    """
    load_starts = load_starts.select("bucket_name", "run_id", "time").distinct()
    intervals = load_starts.groupBy(
        "bucket_name", "run_id", session_window("time", f"{within_sec} seconds")
    ).agg(
        add_seconds(F.min("time"), -within_sec).alias("opens"),
        F.max("time").alias("closes"),
    )
    timeline = (
        intervals.selectExpr(
            "bucket_name", "stack(2, opens, 1, closes, -1) AS (time, step)"
        )
        .unionByName(
            load_starts.selectExpr("bucket_name", "time", "time AS start"), True
        )
        .unionByName(
            markers.selectExpr("bucket_name", "time", "true AS is_marker"), True
        )
        .groupBy("bucket_name", "time")
        .agg(
            *map(
                expr,
                ("sum(step) step", "min(start) start", "bool_or(is_marker) is_marker"),
            )
        )
    )
    running_counts = with_running_aggregates(
        timeline,
        ["bucket_name"],
        ["time"],
        runs=sum_before("step"),
        next_start=min_after("start"),
    )
    runs = col("runs")
    wait_sec = seconds_between("time", coalesce("start", "next_start"))
    return running_counts.filter("is_marker").select(
        "bucket_name",
        col("time").alias("marker_time"),
        runs,
        when(runs > 0, wait_sec).alias("wait_sec"),
        when(runs == 0, "MISSED")
        .when(runs == 1, "OK")
        .otherwise("DOUBLED")
        .alias("outcome"),
    )
