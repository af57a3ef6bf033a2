"""Test that sketch-based reports match exact results within their documented error bounds."""

from collections import Counter

from quayside.operators.messages import VALIDATED_MESSAGES_SQL
from quayside.plans.buyer_sketches import (
    merge_buyer_sketches,
    approx_distinct_buyers,
    estimate_distinct_buyers,
)
from quayside.reports.extract_quality import approx_column_profile
from quayside.reports.message_flow import (
    approx_delivery_lag,
    approx_heavy_products,
    find_heavy_hitter_products,
)
from quayside.schemas import WAREHOUSE_TABLES
from quayside.sources.datasets import read_extracts
from tests.support import assert_same_rows, collect_rows, run_sql


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_column_profile(spark, data_dir):
    profile = {
        row[:2]: row[2:] for row in approx_column_profile(spark, data_dir).collect()
    }
    _, exact = run_sql(
        " UNION ALL ".join(
            f"SELECT '{table}', '{name}', count(*), count(*) - count({name}),"
            f" count(DISTINCT {name}) FROM landing_{table}"
            for table, columns in WAREHOUSE_TABLES.items()
            for name in columns
        ),
        data_dir,
    )
    assert len(profile) == len(exact)
    for table, column, row_count, null_count, distinct_count in exact:
        assert profile[table, column][:2] == (row_count, null_count)
        assert is_close_count(profile[table, column][2], distinct_count)


def test_distinct_buyers(spark, data_dir):
    estimates = {
        row[:2]: row[2] for row in approx_distinct_buyers(spark, data_dir).collect()
    }
    _, exact = run_sql(
        """
        SELECT category, coalesce(strftime(order_date, '%Y-%m'), 'ALL'), count(DISTINCT customer_id)
        FROM landing_orders JOIN landing_order_items USING (order_id)
        JOIN landing_products USING (product_id)
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND category IS NOT NULL
        GROUP BY category, ROLLUP (strftime(order_date, '%Y-%m'))
        """,
        data_dir,
    )
    assert len(estimates) == len(exact)
    assert all(is_close_count(estimates[row[:2]], row[2]) for row in exact)


def test_buyer_sketches_can_be_built_from_overlapping_batches(spark, odd_dir, database):
    tables = read_extracts(spark, odd_dir)
    for predicate in ("order_id < 50", "order_id > 20"):
        merge_buyer_sketches(
            tables | {"orders": tables["orders"].filter(predicate)},
            f"{database}.sketches",
        )
    assert_same_rows(
        estimate_distinct_buyers(spark.table(f"{database}.sketches")),
        collect_rows(approx_distinct_buyers(spark, odd_dir)),
    )


def test_delivery_lag_percentiles(spark, data_dir):
    hourly_stats = sorted(collect_rows(approx_delivery_lag(spark, data_dir)))
    _, exact = run_sql(
        """
        SELECT epoch_us(publish_time) // 3600000000 * 3600,
               list((epoch_us(delivered_at) - epoch_us(publish_time)) / 1e6)
        FROM sales_messages GROUP BY 1 ORDER BY 1
        """,
        data_dir,
    )
    for (start, delivery_count, *estimates, max_lag), (hour, lags) in zip(
        hourly_stats, exact, strict=True
    ):
        assert (start.timestamp(), delivery_count, max_lag) == (
            hour,
            len(lags),
            max(lags),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in lags
            assert sum(lag < estimate for lag in lags) / len(lags) <= quantile + 0.005
            assert sum(lag <= estimate for lag in lags) / len(lags) >= quantile - 0.005


def test_heavy_hitter_products(spark, data_dir):
    estimates = {
        row[:2]: row[2:] for row in approx_heavy_products(spark, data_dir).collect()
    }
    _, messages = run_sql(
        f"WITH {VALIDATED_MESSAGES_SQL} SELECT publish_time::DATE, product FROM judged"
        " WHERE error IS NULL AND product IS NOT NULL",
        data_dir,
    )
    exact = Counter(messages)
    daily_totals = Counter(day for day, _ in messages)
    assert {
        key for key, n in exact.items() if n >= 0.01 * daily_totals[key[0]]
    } <= estimates.keys()
    for key, (estimate, total) in estimates.items():
        assert total == daily_totals[key[0]]
        assert (
            exact[key] >= 0.005 * total and abs(estimate - exact[key]) <= 0.005 * total
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    messages_df = spark.range(400_000).selectExpr(
        "TIMESTAMP '2025-03-30 12:00:00Z' AS publish_time",
        "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 202 = 1 THEN 'light'"
        " ELSE string(id) END AS product",
    )
    (heavy_hitter,) = find_heavy_hitter_products(messages_df).collect()
    assert (
        heavy_hitter.product == "heavy" and abs(heavy_hitter.approx_count - 4000) <= 400
    )
