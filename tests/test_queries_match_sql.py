"""Compare every query expressible in SQL against DuckDB on typical, edge-case and empty input."""

import pytest

from quayside.models import load_duration, revenue_forecast
from quayside.plans import (
    customer_feed,
    dead_letter_replay,
    order_lines,
    product_names,
    sales_by_month,
    sales_load,
    sales_merge,
    sales_star,
    warehouse,
    window_backfill,
)
from quayside.reports import (
    baskets,
    buckets,
    dead_letters,
    extract_quality,
    identity,
    load_gaps,
    load_health,
    load_runs,
    message_flow,
    orders,
    repeats,
    sales,
    sales_quality,
)
from quayside.streaming import health, markers, routing, windows
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    baskets.frequent_product_sets: baskets.FREQUENT_ITEMSETS_SQL,
    baskets.product_pairs: baskets.PRODUCT_PAIRS_SQL,
    buckets.bucket_inventory: buckets.BUCKET_CONTENTS_SQL,
    buckets.landing_manifest: buckets.FOLDER_MANIFEST_SQL,
    buckets.trigger_decisions: buckets.LOADER_DECISIONS_SQL,
    customer_feed.customer_feed_upsert: customer_feed.CURRENT_CUSTOMERS_SQL,
    customer_feed.customer_history: customer_feed.CUSTOMER_VERSIONS_SQL,
    dead_letter_replay.dead_letter_replay: dead_letter_replay.REPLAY_OUTCOMES_SQL,
    dead_letters.dead_letter_sample: dead_letters.ERROR_SAMPLE_SQL,
    dead_letters.dead_letter_summary: dead_letters.HOURLY_ERRORS_SQL,
    dead_letters.message_schema_drift: dead_letters.FIELD_USAGE_SQL,
    extract_quality.landing_key_audit: extract_quality.KEY_AUDIT_SQL,
    extract_quality.landing_orphans: extract_quality.ORPHANS_SQL,
    extract_quality.order_total_reconciliation: extract_quality.UNRECONCILED_ORDERS_SQL,
    health.stream_error_alerts: health.ERROR_ALERTS_SQL,
    health.stream_silence_gaps: health.ACTIVITY_GAPS_SQL,
    identity.customer_identity_clusters: identity.ACCOUNT_CLUSTERS_SQL,
    load_duration.load_duration_fit: load_duration.LOAD_DURATIONS_SQL,
    load_gaps.archive_reconciliation: load_gaps.ARCHIVE_DISCREPANCIES_SQL,
    load_gaps.load_error_causes: load_gaps.ERROR_CAUSES_SQL,
    load_gaps.site_missed_days: load_gaps.MISSED_DAYS_SQL,
    load_health.load_freshness: load_health.TABLE_FRESHNESS_SQL,
    load_health.load_outages: load_health.OUTAGES_SQL,
    load_health.load_volume_anomalies: load_health.VOLUME_ANOMALIES_SQL,
    load_runs.archive_plan: load_runs.ARCHIVE_MOVES_SQL,
    load_runs.load_failures: load_runs.FAILED_RUNS_SQL,
    load_runs.load_log_head: load_runs.LATEST_LOADS_SQL,
    load_runs.load_run_summary: load_runs.RUN_SUMMARIES_SQL,
    markers.stream_batch_readiness: markers.BATCH_READINESS_SQL,
    markers.stream_trigger_run_match: markers.RUNS_PER_MARKER_SQL,
    message_flow.lateness_loss: message_flow.LATENESS_LOSS_SQL,
    message_flow.window_sales_spikes: message_flow.SALES_SPIKES_SQL,
    order_lines.order_items_quarantine: order_lines.QUARANTINED_LINES_SQL,
    order_lines.order_line_facts: order_lines.ORDER_LINE_FACTS_SQL,
    orders.customer_value: orders.RANKED_CUSTOMERS_SQL,
    orders.daily_revenue: orders.DAILY_REVENUE_SQL,
    orders.signup_cohort_retention: orders.COHORT_RETENTION_SQL,
    orders.stock_cover: orders.DAYS_OF_COVER_SQL,
    product_names.product_name_matching: product_names.NAME_MATCHES_SQL,
    repeats.csv_resent_rows: repeats.RESENT_ROWS_SQL,
    repeats.drop_repeated_files: repeats.ALREADY_ARCHIVED_FILES_SQL,
    repeats.redelivery_overcount: repeats.HOURLY_REDELIVERIES_SQL,
    revenue_forecast.revenue_forecast: revenue_forecast.REVENUE_FORECAST_SQL,
    routing.stream_dead_letter_split: routing.ROUTED_MESSAGES_SQL,
    routing.stream_dedup_deliveries: routing.DISTINCT_MESSAGES_SQL,
    routing.stream_sales_ingest: routing.INGESTED_SALES_SQL,
    sales.csv_sales_rollup: sales.SALES_ROLLUP_SQL,
    sales.csv_shipping_delay: sales.SHIPPING_DELAYS_SQL,
    sales.csv_top_products: sales.TOP_PRODUCTS_SQL,
    sales_by_month.csv_sales_month_table: sales_by_month.MONTH_SUMMARY_SQL,
    sales_load.csv_sales_rejects: sales_load.REJECTED_LINES_SQL,
    sales_load.csv_sales_strict_load: sales_load.FILE_OUTCOMES_SQL,
    sales_merge.csv_sales_upsert: sales_merge.CURRENT_SALES_SQL,
    sales_quality.csv_column_profile: sales_quality.TEXT_PROFILE_SQL,
    sales_quality.csv_header_check: sales_quality.HEADER_VALIDATION_SQL,
    sales_star.csv_sales_star_schema: sales_star.SALES_FACTS_SQL,
    warehouse.warehouse_reset: warehouse.RESET_COUNTS_SQL,
    warehouse.warehouse_row_counts: warehouse.ROW_COUNTS_SQL,
    window_backfill.window_backfill_merge: window_backfill.CORRECTED_WINDOWS_SQL,
    windows.stream_category_sales: windows.CATEGORY_SALES_SQL,
    windows.stream_product_windows: windows.PRODUCT_WINDOWS_SQL,
    windows.stream_sliding_sales: windows.SLIDING_SALES_SQL,
    windows.stream_windowed_sales: windows.WINDOW_TOTALS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
