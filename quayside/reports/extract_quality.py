"""Data quality checks for the four landing extracts, whose source declares no constraints."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, when

from quayside.functions.numbers import (
    SKETCH_BITS,
    finite_or_null,
    is_finite,
    rounded_sum,
)
from quayside.operators.extracts import AMOUNT_TOLERANCE, PRIMARY_KEYS
from quayside.sources.datasets import read_extracts

# Referential integrity checks: (violation, join key, source table, referenced table).
FOREIGN_KEYS = (
    ("UNKNOWN_CUSTOMER", "customer_id", "orders", "customers"),
    ("UNKNOWN_ORDER", "order_id", "order_items", "orders"),
    ("UNKNOWN_PRODUCT", "product_id", "order_items", "products"),
    ("NO_ITEMS", "order_id", "orders", "order_items"),
)


def key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null keys, duplicate rows and keys with conflicting rows in each table."""

    def audit_table(name: str, key: str) -> DataFrame:
        df = tables[name]
        row_counts = df.groupBy(*df.columns).agg(count("*").alias("n"))
        key_counts = row_counts.groupBy(key).agg(
            F.sum("n").alias("n"), count("*").alias("versions")
        )
        return key_counts.selectExpr(
            f"'{name}' AS table_name",
            "coalesce(sum(n), 0) AS row_count",
            f"coalesce(sum(n) FILTER (WHERE {key} IS NULL), 0) AS null_keys",
            f"count({key}) AS distinct_keys",
            "coalesce(sum(n - versions), 0) AS repeated_rows",
            f"count({key}) FILTER (WHERE versions > 1) AS conflicting_keys",
        )

    return reduce(
        DataFrame.unionByName,
        (audit_table(name, key) for name, key in PRIMARY_KEYS.items()),
    )


def orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return keys with no match in the referenced table, including nulls, with row counts."""

    def count_rows_by_key(name: str, key: str) -> DataFrame:
        grouped = tables[name].groupBy(col(key).alias("id_value"))
        return grouped.agg(count("*").alias("row_count"))

    violations = (
        count_rows_by_key(source_table, key)
        .join(count_rows_by_key(referenced_table, key), "id_value", "left_anti")
        .select(lit(violation).alias("problem"), "id_value", "row_count")
        for violation, key, source_table, referenced_table in FOREIGN_KEYS
    )
    return reduce(DataFrame.unionByName, violations)


def find_unreconciled_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find orders whose total is missing, conflicting or not the sum of their line items."""
    order_totals = (
        orders.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min(finite_or_null("total_amount")).alias("order_total"),
            F.max(finite_or_null("total_amount")).alias("greatest_total"),
        )
    )
    item_totals = (
        items.filter(is_finite("line_total"))
        .distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            rounded_sum("line_total", 2).alias("items_total"),
        )
    )
    total = col("order_total")
    discrepancy = (
        when(total.isNull(), "NO_TOTAL")
        .when(total != col("greatest_total"), "CONFLICTING_TOTALS")
        .when(col("line_count") == 0, "NO_LINES")
        .when(F.abs(total - col("items_total")) > AMOUNT_TOLERANCE, "MISMATCH")
    )
    return (
        order_totals.join(item_totals, "order_id", "left")
        .fillna({"line_count": 0})
        .select(
            "order_id",
            "order_total",
            "line_count",
            "items_total",
            discrepancy.alias("verdict"),
        )
        .filter("verdict IS NOT NULL")
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null and approximate distinct counts per column, in one scan per table."""

    def build_column_stats(column: str) -> Column:
        # Hash first so the HLL sketch supports any type and counts the empty string as a value.
        hashed = f"IF(`{column}` IS NULL, NULL, xxhash64(`{column}`))"
        return expr(
            f"struct('{column}' AS column_name, count(*) AS row_count,"
            f" count(*) - count(`{column}`) AS null_count,"
            f" hll_sketch_estimate(hll_sketch_agg({hashed}, {SKETCH_BITS})) AS approx_distinct)"
        )

    profiles = (
        df.agg(array(*map(build_column_stats, df.columns)).alias("columns")).select(
            lit(name).alias("table_name"), inline("columns")
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def landing_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each extract's implied primary key for nulls, duplicate rows and conflicts."""
    return key_audit(read_extracts(spark, data_dir))


KEY_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS table_name, count(*) AS row_count, count(*) - count({key}) AS null_keys,
       count(DISTINCT {key}) AS distinct_keys, count(*) - count(DISTINCT t) AS repeated_rows,
       (SELECT count({key}) FROM (
           SELECT {key} FROM landing_{name} u GROUP BY 1 HAVING count(DISTINCT u) > 1
       )) AS conflicting_keys
FROM landing_{name} t""" for name, key in PRIMARY_KEYS.items())


def landing_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned keys in the extracts, such as those left by a partially failed load."""
    return orphans(read_extracts(spark, data_dir))


ORPHANS_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{violation}' AS problem, {key} AS id_value, count(*) AS row_count
FROM landing_{source_table} ANTI JOIN landing_{referenced_table} USING ({key}) GROUP BY 2"""
    for violation, key, source_table, referenced_table in FOREIGN_KEYS
)


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total does not reconcile with the sum of their line items."""
    extracts = read_extracts(spark, data_dir)
    return find_unreconciled_orders(extracts["orders"], extracts["order_items"])


UNRECONCILED_ORDERS_SQL = """
WITH stated AS (
    SELECT order_id, min(total_amount) FILTER (isfinite(total_amount)) AS order_total,
           count(DISTINCT total_amount) FILTER (isfinite(total_amount)) AS totals
    FROM landing_orders WHERE order_id IS NOT NULL GROUP BY 1
),
summed AS (
    SELECT order_id, count(*) AS n,
           round(sum(line_total::VARCHAR::DECIMAL(38, 15)), 2)::DOUBLE AS items_total
    FROM (SELECT DISTINCT * FROM landing_order_items WHERE isfinite(line_total)) GROUP BY 1
)
SELECT order_id, order_total, coalesce(n, 0) AS line_count, items_total,
       CASE WHEN totals = 0 THEN 'NO_TOTAL' WHEN totals > 1 THEN 'CONFLICTING_TOTALS'
            WHEN n IS NULL THEN 'NO_LINES'
            WHEN abs(order_total - items_total) > 0.005 THEN 'MISMATCH' END AS verdict
FROM stated LEFT JOIN summed USING (order_id) WHERE verdict IS NOT NULL
"""


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and approximate distinct counts per extract column as a cheap batch check."""
    return column_profile(read_extracts(spark, data_dir))
