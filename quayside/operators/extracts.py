"""Clean landed extracts, whose keys may be null or duplicated, for joins and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from quayside.functions.numbers import is_finite

# The intended primary key of each warehouse table; uniqueness is not guaranteed.
PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "item_id",
}

# Monetary amounts that differ by at most this much are considered equal.
AMOUNT_TOLERANCE = 0.005


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per non-null key, taking each column's non-null minimum independently."""
    min_exprs = (F.min(name).alias(name) for name in columns)
    return df.filter(col(key).isNotNull()).groupBy(key).agg(*min_exprs)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of the `key` column."""
    return df.filter(col(key).isNotNull()).select(key).distinct()


def is_cancelled() -> Column:
    """Check whether an order's status is cancelled, ignoring case and padding; false for null."""
    return coalesce(col("status").rlike(r"(?i)\A *cancelled *\z"), lit(False))


def revenue_orders(orders: DataFrame) -> DataFrame:
    """Return the distinct orders that count as revenue: dated, finite in total, not cancelled."""
    is_revenue = (
        col("order_date").isNotNull() & is_finite("total_amount") & ~is_cancelled()
    )
    return orders.filter(is_revenue).distinct()


# DuckDB: the CTE equivalent of `revenue_orders`.
REVENUE_ORDERS_SQL = """
revenue_orders AS (
    SELECT DISTINCT * FROM landing_orders
    WHERE order_date IS NOT NULL AND isfinite(total_amount)
      AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
)"""
