"""Tests for message and notification streams: micro-batches, late data, restarts and crashes.

All messages, including the malformed ones, are synthetic test data.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quayside.conventions import BATCH_FILES, MARKER_FILE
from quayside.functions.times import DAY
from quayside.operators.joins import stream_lookup_join
from quayside.operators.messages import finite_sales
from quayside.plans.dead_letter_replay import replay_dead_letters
from quayside.plans.window_backfill import merge_late_sales
from quayside.schemas import (
    BUCKET_EVENT_SCHEMA,
    DEAD_LETTER_SCHEMA,
    DELIVERY_SCHEMA,
    to_ddl,
)
from quayside.session import ROCKSDB_STATE_SETTINGS
from quayside.sources import file_streams
from quayside.sources.datasets import DATASETS, stream_dataset
from quayside.sources.tables import Table
from quayside.sources.topics import subscribe
from quayside.streaming import health, markers, routing, windows
from quayside.streaming.closing import get_open_windows, start_closing_windows
from quayside.streaming.runner import StreamOptions, start_append_stream
from tests.samples import make_message
from tests.support import (
    Crash,
    make_arrow_table,
    assert_same_rows,
    at,
    crashing,
    run_sql,
)


@pytest.fixture
def table(database) -> str:
    return f"{database}.result"


@pytest.fixture
def run(spark, tmp_path, table) -> Callable:
    """Return a helper that publishes messages to a topic and runs a job until it catches up."""

    def publish_and_run(start: Callable, *messages: tuple) -> None:
        if messages:
            filename = f"{len(list(tmp_path.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(messages, DELIVERY_SCHEMA), tmp_path / filename
            )
        start(subscribe(spark, str(tmp_path)), table).awaitTermination()

    return publish_and_run


def stream_in_random_batches(spark, data_dir: str, name: str, folder: Path):
    """Stream a dataset in three micro-batches, with rows in random rather than event-time order."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet")
    order = Random(2).sample(range(len(rows)), len(rows))
    (folder / name).mkdir()
    for batch_id, indices in enumerate([order[:-40], order[-40:-3], order[-3:]]):
        pq.write_table(rows.take(indices), folder / name / f"{batch_id}.parquet")
    reader = spark.readStream.schema(to_ddl(DATASETS[name])).option(
        "maxFilesPerTrigger", 1
    )
    return reader.parquet(str(folder / name))


ORDER_INDEPENDENT_JOBS = {
    routing.start_ingest: (routing.INGESTED_SALES_SQL, "sales_messages"),
    routing.start_deduplication: (routing.DISTINCT_MESSAGES_SQL, "sales_messages"),
    windows.start_windowed_sales: (windows.WINDOW_TOTALS_SQL, "sales_messages"),
    windows.start_product_windows: (windows.PRODUCT_WINDOWS_SQL, "sales_messages"),
    windows.start_sliding_sales: (windows.SLIDING_SALES_SQL, "sales_messages"),
    health.start_error_alerts: (health.ERROR_ALERTS_SQL, "sales_messages"),
    health.start_silence_gaps: (health.ACTIVITY_GAPS_SQL, "sales_messages"),
    markers.start_batch_readiness: (markers.BATCH_READINESS_SQL, "bucket_events"),
    markers.start_trigger_run_match: (
        markers.RUNS_PER_MARKER_SQL,
        "bucket_events",
        "load_log",
    ),
}


@pytest.mark.parametrize(
    "start", ORDER_INDEPENDENT_JOBS, ids=lambda start: start.__name__
)
def test_results_ignore_arrival_order_and_batch_boundaries(
    spark, odd_dir, tmp_path, table, start
):
    sql, *inputs = ORDER_INDEPENDENT_JOBS[start]
    query = start(
        *(stream_in_random_batches(spark, odd_dir, name, tmp_path) for name in inputs),
        table,
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    columns, expected = run_sql(sql, odd_dir)
    assert_same_rows(spark.table(table).select(columns), expected)


@pytest.mark.parametrize("start", [routing.start_ingest, windows.start_windowed_sales])
def test_invalid_payloads_are_routed_to_rejects_table(spark, run, table, start):
    run(start, make_message(1, 2), make_message(2, "x"))
    assert spark.table(table).count() == 1
    assert_same_rows(
        spark.table(f"{table}_rejects"),
        [(make_message(2, "x")[1].decode(), "BAD_TYPE")],
    )


@pytest.mark.parametrize("start", [routing.start_ingest, windows.start_windowed_sales])
def test_strict_mode_fails_before_writing_invalid_batch(spark, run, table, start):
    run(partial(start, strict=True), make_message(1, 2))
    with pytest.raises(StreamingQueryException, match="BadMessage: BAD_TYPE"):
        run(partial(start, strict=True), make_message(61, 3), make_message(62, "x"))
    assert spark.table(table).count() == 1
    run(start)
    assert spark.table(table).count() == 2


def test_crash_between_table_writes_creates_no_duplicates(spark, run, table):
    start = partial(routing.start_dead_letter_split, dead_letter_table=f"{table}_dead")
    run(start, make_message(1, 1), make_message(1, "a"))
    with crashing(Table, "append_once", after=1), pytest.raises(
        StreamingQueryException
    ):
        run(start, make_message(2, 2), make_message(2, "b"))
    assert (spark.table(table).count(), spark.table(f"{table}_dead").count()) == (1, 2)
    run(start, make_message(3, 3), make_message(3, 3))
    assert_same_rows(
        spark.table(table), [("A", 1.0), ("A", 2.0), ("A", 3.0), ("A", 3.0)]
    )
    assert spark.table(f"{table}_dead").count() == 2


def test_stream_with_separate_checkpoint_appends_to_same_table(
    spark, run, table, tmp_path
):
    run(routing.start_ingest, make_message(1, 1))
    run(
        partial(
            routing.start_ingest,
            options=StreamOptions(checkpoint=f"{tmp_path}-checkpoint"),
        )
    )
    assert spark.table(table).count() == 2


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, table):
    options = StreamOptions(every="100 milliseconds")
    query = routing.start_ingest(
        subscribe(spark, str(tmp_path)), table, options=options
    )
    try:
        for count in (1, 2):
            pq.write_table(
                make_arrow_table([make_message(1, 1)], DELIVERY_SCHEMA),
                tmp_path / "_unfinished",
            )
            (tmp_path / "_unfinished").rename(tmp_path / f"{count}.parquet")
            query.processAllAvailable()
            query.processAllAvailable()  # The first call may return based on a stale file listing
            assert spark.table(table).count() == count
    finally:
        query.stop()


def test_open_window_survives_crash_and_counts_replayed_batch_once(spark, run, table):
    run(windows.start_windowed_sales, make_message(0, 1), make_message(60, 2))
    with crashing(Table, "_alter"), pytest.raises(StreamingQueryException):
        run(windows.start_windowed_sales, make_message(59.999999, 4))
    run(windows.start_windowed_sales)
    assert_same_rows(
        spark.table(table).drop("window_date"),
        [("2025-03-30 00:01:00", 5.0), ("2025-03-30 00:02:00", 2.0)],
    )


@pytest.mark.parametrize(
    "start", [windows.start_windowed_sales, windows.start_product_windows]
)
def test_sales_beyond_allowed_lateness_are_routed_to_late_table(
    spark, run, table, start
):
    run(partial(start, lateness="2 minutes"), make_message(5, 1), make_message(300, 2))
    run(
        partial(start, lateness="2 minutes"),
        make_message(30, 100),
        make_message(200, 4),
        make_message(1, "x"),
    )
    assert_same_rows(spark.table(table).select("total_sales"), [(1.0,), (2.0,), (4.0,)])
    assert_same_rows(spark.table(f"{table}_late"), [(0, at(30), "A", 100.0, at(30))])


@pytest.mark.parametrize(
    "start",
    [
        windows.start_sliding_sales,
        windows.start_category_sales,
        routing.start_deduplication,
        health.start_error_alerts,
        health.start_silence_gaps,
    ],
)
def test_streams_with_allowed_lateness_route_late_rows_to_late_table(
    spark, run, table, start
):
    if start is windows.start_category_sales:
        start = partial(
            start, products=spark.sql("SELECT 'A' AS product_name, 'c' AS category")
        )
    run(partial(start, lateness="1 minute"), make_message(5, 1), make_message(9000, 2))
    run(partial(start, lateness="1 minute"), make_message(30, 4), make_message(8990, 8))
    assert_same_rows(spark.table(f"{table}_late").select("publish_time"), [(at(30),)])


def count_rows_written(spark, table: str, job: Callable[[], object]) -> int:
    files_before = set(spark.table(table).inputFiles())
    job()
    new_files = set(spark.table(table).inputFiles()) - files_before
    return spark.read.parquet(*new_files).count() if new_files else 0


def test_product_windows_rewrite_only_affected_hour(spark, run, table):
    run(
        windows.start_product_windows,
        *(make_message(1200 * step, 1) for step in range(18)),
    )
    run_next_batch = partial(run, windows.start_product_windows, make_message(1, 1))
    assert count_rows_written(spark, table, run_next_batch) == 3


def test_late_event_rewrites_only_days_with_changed_readiness(spark, tmp_path, table):
    def process_events(*events: tuple[str, float, str, str]) -> None:
        rows = [
            (0, site, f"landing/{filename}", event_type, 0, at(day * DAY), at(0))
            for site, day, filename, event_type in events
        ]
        batch_path = tmp_path / f"{len(list(tmp_path.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, BUCKET_EVENT_SCHEMA), batch_path)
        events_df = spark.readStream.schema(to_ddl(BUCKET_EVENT_SCHEMA)).parquet(
            str(tmp_path)
        )
        markers.start_batch_readiness(events_df, table).awaitTermination()

    marker_events = [
        (site, day, MARKER_FILE, "finalized")
        for site in "ab"
        for day in range(0, 20, 4)
    ]
    process_events(*marker_events, ("a", 5, "orders.parquet", "deleted"))
    late_event = "a", 3, "orders.parquet", "finalized"
    assert count_rows_written(spark, table, lambda: process_events(late_event)) == 2
    assert (
        count_rows_written(spark, table, lambda: process_events(marker_events[0])) == 0
    )


def test_late_sale_updates_product_total_but_not_latest_sale(spark, run, table):
    run(
        windows.start_product_totals,
        make_message(9, 1),
        make_message(9, 2),
        make_message(1, 5, None),
    )
    run(windows.start_product_totals, make_message(3, 8), make_message(2, 1, None))
    assert_same_rows(
        spark.table(table), [("A", 3, 11.0, at(9), 2.0), (None, 2, 6.0, at(2), 1.0)]
    )


@pytest.mark.parametrize(
    "start", [windows.start_product_totals, windows.start_product_windows]
)
def test_upsert_stream_updates_state_once_per_batch(spark, tmp_path, table, start):
    for batch_id in range(2):
        pq.write_table(
            make_arrow_table([make_message(1, 1)], DELIVERY_SCHEMA),
            tmp_path / f"{batch_id}.parquet",
        )
        query = start(subscribe(spark, str(tmp_path)), table)
        query.awaitTermination()
        assert [
            state.numRowsUpdated for state in query.lastProgress.stateOperators
        ] == [1]
        assert (
            "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
        )


def test_alert_is_retracted_when_error_rate_drops(spark, run, table):
    run(health.start_error_alerts, *[make_message(1, "x")] * 3)
    assert_same_rows(
        spark.table(table).drop("window_date"), [(at(900), 3, 3, "BAD_TYPE")]
    )
    run(health.start_error_alerts, *[make_message(2, 1)] * 12)
    assert spark.table(table).isEmpty()


def test_late_message_splits_activity_gap(spark, run, table):
    run(health.start_silence_gaps, make_message(0, 1), make_message(600.5, 1))
    assert_same_rows(spark.table(table), [(at(0), at(600.5), 600.5)])
    run(health.start_silence_gaps, make_message(300, 1))
    assert_same_rows(spark.table(table), [(at(300), at(600.5), 300.5)])


def test_readiness_retains_old_file_state_and_applies_very_late_deletions(
    spark, tmp_path, table
):
    def process_events(*events: tuple[int, str, str]) -> list[bool]:
        rows = [
            (0, "site", f"landing/{filename}", event_type, 0, at(day * DAY), at(0))
            for day, filename, event_type in events
        ]
        batch_path = tmp_path / f"{len(list(tmp_path.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, BUCKET_EVENT_SCHEMA), batch_path)
        events_df = spark.readStream.schema(to_ddl(BUCKET_EVENT_SCHEMA)).parquet(
            str(tmp_path)
        )
        markers.start_batch_readiness(events_df, table).awaitTermination()
        return [
            row.is_ready for row in spark.table(table).orderBy("marker_time").collect()
        ]

    assert process_events(
        *((0, filename, "finalized") for filename in BATCH_FILES)
    ) == [True]
    assert process_events((30, MARKER_FILE, "finalized")) == [True, True]
    assert process_events((60, MARKER_FILE, "finalized")) == [True, True, True]
    assert spark.table(f"{table}_settled").count() == len(BATCH_FILES)
    assert process_events((40, "orders.parquet", "deleted")) == [True, True, False]
    assert process_events((90, MARKER_FILE, "finalized")) == [True, True, False, False]


def test_backlog_is_fully_processed_in_multiple_batches(
    spark, tmp_path, table, monkeypatch
):
    monkeypatch.setattr(file_streams, "BATCH_BYTES_PER_CORE", 1)
    dataset_dir = tmp_path / "sales_messages.parquet"
    dataset_dir.mkdir()
    for part in range(3):
        pq.write_table(
            make_arrow_table([make_message(part, part)], DELIVERY_SCHEMA),
            dataset_dir / f"{part}.parquet",
        )
    query = routing.start_ingest(
        stream_dataset(spark, str(tmp_path), "sales_messages"), table
    )
    query.awaitTermination()
    assert (len(query.recentProgress), spark.table(table).count()) == (3, 3)


@pytest.mark.parametrize("lateness", [None, "1 hour"])
def test_deduplication_writes_each_message_once_when_batch_is_replayed(
    spark, run, table, lateness
):
    start = partial(routing.start_deduplication, lateness=lateness)
    run(start, make_message(1, 1), make_message(1, 1))
    with crashing(Table, "_move_files"), pytest.raises(StreamingQueryException):
        run(start, make_message(1, 1), make_message(2, 2))
    run(start, make_message(2, 2), make_message(9000, 3))
    run(start, make_message(1, 1))
    assert_same_rows(spark.table(table).select("sales"), [(1.0,), (2.0,), (3.0,)])


def test_stream_lookup_join_handles_table_too_large_to_broadcast(spark, run, table):
    def start(deliveries_df, table_name):
        prices_df = spark.sql("SELECT 'A' AS product, 2D AS price")
        enriched_df = stream_lookup_join(
            finite_sales(deliveries_df), prices_df, "product", limit=0
        )
        return start_append_stream(
            enriched_df, Table(spark, table_name, {"price": "double"}), StreamOptions()
        )

    run(start, make_message(1, 1), make_message(1, 1), make_message(1, 1, "B"))
    assert_same_rows(spark.table(table), [(2.0,), (2.0,), (None,)])


def test_deduplication_persists_state_in_rocksdb_across_restarts(
    spark, tmp_path, table
):
    for batch_id in range(2):
        pq.write_table(
            make_arrow_table([make_message(1, 1)], DELIVERY_SCHEMA),
            tmp_path / f"{batch_id}.parquet",
        )
        query = routing.start_deduplication(subscribe(spark, str(tmp_path)), table)
        query.awaitTermination()
        assert (
            "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
        )
    assert spark.table(table).count() == 1
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_SETTINGS)


@pytest.mark.parametrize("crash_in", [None, "append_once", "replace"])
def test_windows_close_once_and_late_sales_are_backfilled(spark, run, table, crash_in):
    start = partial(start_closing_windows, late_table=f"{table}_late", lateness_sec=10)
    run(start, make_message(5, 1), make_message(69, 2))
    assert spark.table(table).isEmpty()
    run(start, make_message(30, 4), make_message(70, 8))
    last_batch = (
        make_message(31, 16),
        make_message(119, 32),
        make_message(200, 64),
        make_message(-30, 128),
    )
    if crash_in:
        calls_before_crash = {"append_once": 1, "replace": 0}[crash_in]
        with crashing(Table, crash_in, after=calls_before_crash), pytest.raises(
            StreamingQueryException
        ):
            run(start, *last_batch)
        run(start)
    else:
        run(start, *last_batch)

    def read_totals():
        return spark.table(table).selectExpr("right(window_end, 5)", "total_sales")

    assert_same_rows(read_totals(), [("01:00", 5.0), ("02:00", 42.0)])
    assert_same_rows(
        get_open_windows(spark.table(f"{table}_open")), [("2025-03-30 00:04:00", 64.0)]
    )
    for _ in range(2):
        merge_late_sales(spark.table(f"{table}_late"), table)
        assert_same_rows(
            read_totals(), [("00:00", 128.0), ("01:00", 21.0), ("02:00", 42.0)]
        )


def test_interrupted_replay_recovers_each_dead_letter_once(spark, run, table):
    dead_letter_table = f"{table}_dead"
    start = partial(
        routing.start_dead_letter_split, dead_letter_table=dead_letter_table
    )
    run(start, make_message(1, "1.5"), make_message(1, "n/a"))
    with crashing(Table, "replace"), pytest.raises(Crash):
        replay_dead_letters(spark, dead_letter_table, table)
    run(start, make_message(2, "2.5"))
    for _ in range(3):
        replay_dead_letters(spark, dead_letter_table, table)
    assert_same_rows(spark.table(table), [("A", 1.5), ("A", 2.5)])
    assert_same_rows(
        spark.table(dead_letter_table),
        [(make_message(1, "n/a")[1].decode(), "BAD_TYPE")],
    )


def test_replay_preserves_concurrently_appended_dead_letter(spark, table, monkeypatch):
    dead_letter_table = Table(spark, f"{table}_dead", DEAD_LETTER_SCHEMA)
    dead_letter_df = spark.sql(
        "SELECT 'made up' AS raw_message, 'INVALID_JSON' AS error"
    )
    dead_letter_table.append(dead_letter_df)
    original_replace = Table.replace

    def replace_with_concurrent_append(*args):
        wait(
            [pool.submit(dead_letter_table.append_once, dead_letter_df, "rival")],
            timeout=3,
        )
        return original_replace(*args)

    monkeypatch.setattr(Table, "replace", replace_with_concurrent_append)
    with ThreadPoolExecutor(1) as pool:
        replay_dead_letters(spark, dead_letter_table.name, table)
    assert dead_letter_table.read().count() == 2
