"""Commands for inspecting a loaded warehouse and building derived tables."""

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import JobFailed
from quayside.plans import buyer_sketches, order_lines
from quayside.plans.warehouse import open_warehouse
from quayside.reports import extract_quality, load_gaps, load_health, load_runs, orders
from quayside.sources.tables import Table

TABLE_REPORTS = {
    "keys": extract_quality.key_audit,
    "orphans": extract_quality.orphans,
    "columns": extract_quality.column_profile,
    "revenue": orders.revenue_by_day,
    "customers": orders.ranked_customers,
    "retention": orders.cohort_retention,
    "stock": orders.days_of_cover,
}
LOG_REPORTS = {
    "runs": load_runs.run_summaries,
    "failures": load_runs.failed_runs,
    "causes": load_gaps.error_causes,
    "freshness": load_health.table_freshness,
    "outages": load_health.outages,
    "volumes": load_health.volume_anomalies,
}


def row_counts(spark: SparkSession, database: str) -> DataFrame:
    """Show the row count of each warehouse table, creating any missing tables."""
    return open_warehouse(spark, database).row_counts()


def audit_log(spark: SparkSession, database: str) -> DataFrame:
    """Show the latest entries in a warehouse's audit log."""
    return load_runs.get_latest_loads(open_warehouse(spark, database).load_log.read())


def report(spark: SparkSession, name: str, database: str) -> DataFrame:
    """Show a report on a warehouse.

    Table reports: keys, orphans, columns, revenue, customers, retention or stock.
    Audit log reports: runs, failures, causes, freshness, outages or volumes.
    """
    if name in TABLE_REPORTS:
        return TABLE_REPORTS[name](open_warehouse(spark, database).tables())
    if name in LOG_REPORTS:
        return LOG_REPORTS[name](open_warehouse(spark, database).load_log.read())
    report_names = ", ".join([*TABLE_REPORTS, *LOG_REPORTS])
    raise JobFailed(f"There is no report {name}; choose from {report_names}")


def derive(spark: SparkSession, database: str) -> None:
    """Refresh the derived tables from a warehouse's latest batch.

    Updates sound_order_items and its quarantine table, order_line_facts and buyer_sketches.
    """
    tables = open_warehouse(spark, database).tables()
    order_lines.load_valid_order_lines(tables, f"{database}.sound_order_items")
    order_lines.write_order_line_facts(tables, f"{database}.order_line_facts")
    buyer_sketches.merge_buyer_sketches(tables, f"{database}.buyer_sketches")


def reset(spark: SparkSession, database: str) -> None:
    """Truncate a warehouse's four data tables, keeping their definitions and the audit log."""
    open_warehouse(spark, database).reset()


def superseded(spark: SparkSession, table: str) -> str:
    """List old data folders that a table no longer references, for retention cleanup."""
    return "\n".join(Table.existing(spark, table).superseded_folders())


COMMANDS = (row_counts, audit_log, report, derive, reset, superseded)
