"""Test report boundary cases on small synthetic inputs against hand-computed results."""

import json
import math
from collections.abc import Callable
from datetime import date

import pytest

from quayside.conventions import LANDING_MARKER
from quayside.reports import (
    baskets,
    buckets,
    dead_letters,
    extract_quality,
    identity,
    load_health,
    load_runs,
    message_flow,
    orders,
    sales,
    sales_quality,
)
from quayside.schemas import SALES_SCHEMA, WAREHOUSE_TABLES
from quayside.sources.datasets import DATASETS
from tests.odd_datasets import write_datasets
from tests.samples import HEADER, make_message, sale
from tests.support import assert_same_rows, at


@pytest.fixture
def report(spark, tmp_path) -> Callable:
    """Run a query on the given rows; all other datasets are empty."""

    def run_query(query: Callable, **datasets: list[tuple]):
        return query(
            spark, write_datasets(tmp_path, dict.fromkeys(DATASETS, []) | datasets)
        )

    return run_query


def load(
    run_id: str,
    status: str,
    start_sec: float,
    duration_sec: float = 1,
    table: str = "orders",
    rows=0,
):
    uri = f"gs://site/landing/{table}.parquet"
    error = f"no {table}" if status == "FAILED" else None
    timing = at(start_sec), at(start_sec + duration_sec), float(duration_sec)
    return (
        run_id,
        f"{table}.parquet",
        uri,
        table,
        status,
        rows,
        error,
        *timing,
        LANDING_MARKER,
    )


def make_event(
    event_id: int,
    name: str,
    event_type: str,
    event_sec: float,
    delivered_sec: float = 0,
    size=None,
) -> tuple:
    return event_id, "site", name, event_type, size, at(event_sec), at(delivered_sec)


def make_export_lines(*rows: dict) -> list[tuple]:
    defaults = dict.fromkeys(SALES_SCHEMA, "") | {"row_id": 1, "sales": 1}
    lines = [HEADER, *(",".join(map(str, (defaults | row).values())) for row in rows)]
    return [("a.csv", line_no, line) for line_no, line in enumerate(lines, 1)]


def customer(customer_id, email=None, region=None, signup=None) -> tuple:
    return customer_id, None, email, region, signup, None


def order(order_id, customer_id=None, day=None, total=None, status=None) -> tuple:
    return order_id, customer_id, day and date(2025, *day), status, None, total


def item(item_id, order_id, product_id=None, quantity=None, total=None) -> tuple:
    return item_id, order_id, product_id, quantity, None, total


def test_late_sale_is_dropped_once_watermark_reaches_its_deadline(report):
    def make_delivery(published_sec: int, delivered_sec: int, amount: int) -> tuple:
        return *make_message(published_sec, amount)[:3], at(delivered_sec)

    rows = [
        make_delivery(120, 200, 1),
        make_delivery(0, 200, 2),
        make_delivery(59, 201, 4),
        make_delivery(60, 201, 8),
    ]
    expected = [(0, 2, 12.0, 2), (10, 1, 4.0, 1), (60, 1, 4.0, 1)]
    expected += [(lateness_sec, 0, 0.0, 0) for lateness_sec in (300, 1800, 21600)]
    assert_same_rows(report(message_flow.lateness_loss, sales_messages=rows), expected)


def test_spike_requires_full_hour_baseline_with_nonzero_variance(report):
    rows = [make_message(0, 60), make_message(3600, 121), make_message(9000, 999)]
    spikes_df = report(message_flow.window_sales_spikes, sales_messages=rows)
    assert_same_rows(spikes_df, [(at(3660), 121.0, 1.0, 120 / math.sqrt(60))])


def test_dead_letters_are_counted_by_hour_and_compared_as_bytes(report):
    rows = [(0, payload, at(3599), at(0)) for payload in (b"\xff", b"\xfe", b"\xff")]
    rows += [make_message(0, 1), (0, b"[]", at(3600), at(0))]
    assert_same_rows(
        report(dead_letters.dead_letter_summary, sales_messages=rows),
        [
            (at(0), "INVALID_UTF8", 3, 2, at(3599), 0.75),
            (at(3600), "NOT_AN_OBJECT", 1, 1, at(3600), 1.0),
        ],
    )


def test_schema_drift_uses_last_value_of_duplicate_json_key(report):
    payloads = [
        b'{"sales":1,"sales":"1"}',
        json.dumps({"sales": math.nan, "Sales": {"x": 1}}).encode(),
    ]
    rows = [(0, payload, at(1), at(0)) for payload in [*payloads, b"{}"]]
    drift_df = report(dead_letters.message_schema_drift, sales_messages=rows)
    assert_same_rows(
        drift_df.drop("first_seen", "last_seen"),
        [("sales", "string", 1, False), ("sales", "number", 1, True)]
        + [("Sales", "object", 1, False)],
    )


def test_outage_ends_only_on_successful_load(report):
    statuses = ["FAILED", "failed", "FAILED", "SUCCESS", "FAILED"]
    rows = [load(f"run-{n}", status, 10 * n, 0.5) for n, status in enumerate(statuses)]
    assert_same_rows(
        report(load_health.load_outages, load_log=rows + rows[:1]),
        [
            ("site", "orders", "run-0", at(0), 2, at(30.5), 30.5),
            ("site", "orders", "run-4", at(40), 1, None, None),
        ],
    )


def test_exactly_half_or_double_baseline_volume_is_not_anomalous(report):
    volumes = [10] * 6 + [99, 5, 20, 4, 21]
    rows = [
        load(f"run-{n}", "SUCCESS", n, rows=volume) for n, volume in enumerate(volumes)
    ]
    assert_same_rows(
        report(load_health.load_volume_anomalies, load_log=rows),
        [
            ("run-9", "orders", "site", 4, 10, "DROP"),
            ("run-10", "orders", "site", 21, 10, "SURGE"),
        ],
    )


def test_partial_failure_appears_in_failure_summary_and_freshness_reports(report):
    rows = [load("old", "SUCCESS", 0, 0.125, "products", 3)]
    rows += [load("new", "SUCCESS", 1790, 10.125, rows=5)]
    rows += [
        load("new", "FAILED", 1791, 2, table) for table in ("products", "customers") * 2
    ]
    assert_same_rows(
        report(load_runs.load_failures, load_log=rows),
        [("new", ["customers", "products"], "no customers", at(1793), 1)],
    )
    assert_same_rows(
        report(load_runs.load_run_summary, load_log=rows),
        [
            ("old", "INCOMPLETE", 3, at(0), 0.12, "products"),
            ("new", "FAILED", 5, at(1790), 10.12, "orders"),
        ],
    )
    assert_same_rows(
        report(load_health.load_freshness, load_log=rows),
        [
            ("site", "products", "old", at(0.125), 3, 0.5, True),
            ("site", "orders", "new", at(1800.125), 5, 0.0, True),
            ("site", "customers", None, None, None, None, True),
        ],
    )


def test_archive_adds_time_suffix_only_to_later_complete_runs_on_same_day(report):
    start_times = {"first": 60, "second": 86_399, "next day": 86_400}
    rows = [
        load(run_id, "SUCCESS", start_times[run_id], table=t)
        for run_id in start_times
        for t in WAREHOUSE_TABLES
    ]
    rows.append(load("partial", "SUCCESS", 0))
    moves = report(load_runs.archive_plan, load_log=rows).collect()
    assert len(moves) == 15
    assert {
        move.run_id: move.dest for move in moves if move.src.endswith(LANDING_MARKER)
    } == {
        "first": "archive/2025-03-30/complete.txt",
        "second": "archive/2025-03-30/complete_235959.txt",
        "next day": "archive/2025-03-31/complete.txt",
    }


def test_redelivered_event_triggers_run_until_marker_is_deleted(report):
    rows = [
        make_event(1, LANDING_MARKER, "finalized", 10, delivered_sec)
        for delivered_sec in (9, 10, 19, 19, 20)
    ]
    rows += [
        make_event(2, LANDING_MARKER, "deleted", 20, 99),
        make_event(3, "complete.txt", "finalized", 0),
    ]
    decisions_df = report(buckets.trigger_decisions, bucket_events=rows).orderBy(
        "delivered_at"
    )
    assert [row.decision for row in decisions_df.collect()] == [
        "IGNORE",
        "SKIP",
        "RUN",
        "RUN",
        "SKIP",
    ]


def test_inventory_counts_only_writes_after_latest_object_deletion(report):
    writes = [
        ("a/x", 1, 100),
        ("a/x", 3, 1),
        ("a/x", 3, 2),
        ("a/y", 4, 50),
        ("a/y", 5, None),
    ]
    writes += [("a/tied", 2, 9), ("top", 7, 8)]
    rows = [
        make_event(0, name, "finalized", event_sec, size=size)
        for name, event_sec, size in writes
    ]
    rows += [make_event(0, name, "deleted", 2) for name in ("a/x", "a/tied")]
    assert_same_rows(
        report(buckets.bucket_inventory, bucket_events=rows),
        [("site", "a", 2, 2, 1, at(3)), ("site", "", 1, 8, 0, at(7))],
    )


def test_manifest_ignores_directory_with_marker_name(report):
    rows = [
        ("f/complete.txt", True, at(0), None),
        ("f/sub/products.parquet", False, at(0), b"x"),
    ]
    rows += [
        ("f/orders.parquet", False, at(0), None),
        ("f/.stray", False, at(0), b"xy"),
    ]
    expected = [
        (f"{table}.parquet", table, True, False, None) for table in WAREHOUSE_TABLES
    ]
    expected = [row for row in expected if row[1] != "orders"]
    expected += [
        ("orders.parquet", "orders", True, True, 0),
        (".stray", None, False, True, 2),
    ]
    manifest_df = report(buckets.landing_manifest, source_files=rows)
    assert_same_rows(manifest_df, [("f", *row, False) for row in expected])


def test_header_check_compares_only_alphanumeric_characters(report):
    headers = {
        "OK": "\ufeff" + HEADER.title().replace("_", " "),
        "REORDERED": HEADER.replace("city,state", "state,city"),
        "NO_HEADER": sale(1),
        "DIFFERENT": HEADER.removesuffix(",sales"),
    }
    misplaced_columns = [[], ["city", "state"], [*SALES_SCHEMA], ["sales"]]
    rows = [(status, 1, line) for status, line in headers.items()]
    assert_same_rows(
        report(sales_quality.csv_header_check, sales_csv_lines=rows),
        [
            (status, status, columns, 0)
            for status, columns in zip(headers, misplaced_columns)
        ],
    )


def test_rollup_distinguishes_empty_strings_from_subtotals(report):
    rows = make_export_lines(
        {"customer_id": "c", "sales": 5},
        {"sub_category": "s", "sales": -2},
        {"sales": "inf"},
    )
    totals = [
        (depth, *[""] * depth, *[None] * (3 - depth), 2, 1, 3.0) for depth in range(3)
    ]
    assert_same_rows(
        report(sales.csv_sales_rollup, sales_csv_lines=rows),
        [*totals, (3, "", "", "", 1, 1, 5.0), (3, "", "", "s", 1, 0, -2.0)],
    )


def test_product_ranking_breaks_ties_by_id(report):
    rows = make_export_lines(
        *({"product_id": product_id} for product_id in "jihgfedcbaZj"), {"sales": 99}
    )
    ranked_df = report(sales.csv_top_products, sales_csv_lines=rows).select(
        "place", "product_id"
    )
    assert_same_rows(ranked_df, enumerate("jZabcdefgh", 1))


def test_shipping_delay_requires_valid_chronological_dates(report):
    ship_dates = ["28/02/2024", "2024-03-01", "2024-02-27", "30/02/2024", "1/3/2024"]
    rows = make_export_lines(
        *({"order_date": "2024-02-28", "ship_date": day} for day in ship_dates)
    )
    delays_df = report(sales.csv_shipping_delay, sales_csv_lines=rows)
    assert_same_rows(delays_df, [("", "", 2, 3, 1.0, 0, 2)])


def test_nulls_and_nans_match_in_duplicate_check_but_null_keys_never_join(report):
    rows = [order(1, total=math.nan)] * 2 + [order(2, 7), order(2, 8), order(None, 7)]
    tables = {
        "landing_orders": rows,
        "landing_customers": [customer(7), customer(None)],
    }
    audit_df = report(extract_quality.landing_key_audit, **tables).filter(
        "table_name = 'orders'"
    )
    assert_same_rows(audit_df, [("orders", 5, 1, 2, 1, 1)])
    unknown_customers = [("UNKNOWN_CUSTOMER", None, 2), ("UNKNOWN_CUSTOMER", 8, 1)]
    empty_orders = [("NO_ITEMS", 1, 2), ("NO_ITEMS", 2, 2), ("NO_ITEMS", None, 1)]
    assert_same_rows(
        report(extract_quality.landing_orphans, **tables),
        unknown_customers + empty_orders,
    )


def test_reconciliation_reports_first_failed_check_per_order(report):
    totals = [(1, math.nan), (2, 1.0), (2, 2.0), (3, 1.0), (4, 1.006), (5, 1.004)]
    result_df = report(
        extract_quality.order_total_reconciliation,
        landing_orders=[order(order_id, total=total) for order_id, total in totals],
        landing_order_items=[
            item(1, 3, total=math.inf),
            *[item(2, 4, total=1.0), item(3, 5, total=1.0)] * 2,
        ],
    )
    assert_same_rows(
        result_df,
        [
            (1, None, 0, None, "NO_TOTAL"),
            (2, 1.0, 0, None, "CONFLICTING_TOTALS"),
            (3, 1.0, 0, None, "NO_LINES"),
            (4, 1.006, 1, 1.0, "MISMATCH"),
        ],
    )


def test_revenue_deduplicates_orders_and_uses_seven_day_rolling_window(report):
    order_rows = [order(1, 1, (1, 1), 1.0)] * 2 + [
        order(2, 1, (1, 7), 2.0),
        order(3, 1, (1, 8), -4.0),
    ]
    tables = {
        "landing_customers": [
            customer(1, region="b"),
            customer(1, region="a"),
            customer(2),
            customer(3),
        ],
        "landing_orders": [*order_rows, order(4, 2, (1, 8), 8.0, " Cancelled ")],
    }
    daily_totals = [(1, 1.0, 1.0), (7, 2.0, 3.0), (8, -4.0, -2.0)]
    assert_same_rows(
        report(orders.daily_revenue, **tables),
        [(date(2025, 1, day), "a", 1, *revenue) for day, *revenue in daily_totals],
    )
    inactive_customers = [
        (customer_id, 0, 0.0, None, None, 1) for customer_id in (2, 3)
    ]
    active_customer = 1, 3, -1.0, date(2025, 1, 1), date(2025, 1, 8), 3
    assert_same_rows(
        report(orders.customer_value, **tables), [*inactive_customers, active_customer]
    )


def test_retention_counts_calendar_months_since_signup(report):
    result_df = report(
        orders.signup_cohort_retention,
        landing_customers=[
            customer(customer_id, signup=date(2025, 2, 28)) for customer_id in (1, 1, 2)
        ],
        landing_orders=[order(0, 1, day) for day in [(1, 31), (2, 1), (3, 1), (3, 31)]],
    )
    assert_same_rows(
        result_df, [(date(2025, 2, 1), months, 2, 1, 0.5) for months in (0, 1)]
    )


def test_stock_cover_uses_thirty_day_lookback(report):
    result_df = report(
        orders.stock_cover,
        landing_products=[
            (product_id, None, None, None, stock)
            for product_id, stock in [(1, 5), (2, -3), (3, 9)]
        ],
        landing_orders=[
            order(1, day=(1, 1)),
            order(2, day=(1, 2)),
            order(3, day=(1, 31)),
        ],
        landing_order_items=[
            item(0, 1, 1, 99),
            item(0, 2, 1, 2),
            item(0, 3, 1, -1),
            item(0, 3, 2, 1),
        ],
    )
    assert_same_rows(result_df, [(1, 5, 2, 75.0), (2, -3, 1, 0.0), (3, 9, 0, None)])


def test_product_pair_requires_three_distinct_baskets(report):
    order_baskets = [[1, 2, 3], [1, 2, 3, 3], [1, 2], [1], [4], [None]]
    rows = [
        item(0, order_id, product_id)
        for order_id, basket in enumerate(order_baskets)
        for product_id in basket
    ]
    assert_same_rows(
        report(baskets.product_pairs, landing_order_items=rows), [(1, 2, 3, 4, 3, 1.25)]
    )


def test_baskets_ignore_null_ids_and_duplicate_lines(spark, tmp_path):
    order_baskets = {order_id: [1, 2, 3, 3, None] for order_id in range(4)}
    order_baskets |= {4: [1, 2, 3, 9] * 100, 5: [9] * 5, 6: [None], None: [1, 2, 3]}
    rows = [
        item(0, order_id, product_id)
        for order_id, basket in order_baskets.items()
        for product_id in basket
    ]
    data_dir = write_datasets(
        tmp_path, dict.fromkeys(DATASETS, []) | {"landing_order_items": rows}
    )
    pairs = [[1, 2], [1, 3], [2, 3]]
    assert_same_rows(
        baskets.product_pairs(spark, data_dir), [(*p, 5, 5, 5, 1.2) for p in pairs]
    )
    assert_same_rows(
        baskets.frequent_product_sets(spark, data_dir),
        [(itemset, len(itemset), 5, 5 / 6) for itemset in [*pairs, [1, 2, 3]]],
    )


def test_accounts_are_linked_transitively_by_valid_emails(report):
    accounts = [
        (1, "a@x"),
        (2, " A@X "),
        (2, "b@x"),
        (3, "b@x"),
        (4, "n/a"),
        (5, "n/a"),
    ]
    rows = [customer(*account) for account in accounts]
    assert_same_rows(
        report(identity.customer_identity_clusters, landing_customers=rows),
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
    )
