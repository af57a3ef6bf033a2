"""Revenue, customer and stock reports on the warehouse tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, trunc, unix_date

from quayside.functions.numbers import rounded_sum
from quayside.operators.extracts import (
    REVENUE_ORDERS_SQL,
    distinct_keys,
    deduplicate_by_key,
    revenue_orders,
)
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import (
    sum_after,
    with_running_aggregates,
    with_trailing_aggregates,
)
from quayside.operators.reuse import materialize
from quayside.sources.datasets import read_extracts


def revenue_by_day(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate revenue by day and customer region, with a seven-day total ending on each day."""
    regions = deduplicate_by_key(tables["customers"], "customer_id", "region")
    daily_totals = (
        lookup_join(revenue_orders(tables["orders"]), regions, "customer_id")
        .groupBy("order_date", "region")
        .agg(count("*").alias("order_count"), F.sum("total_amount").alias("revenue"))
        .withColumn("day", unix_date("order_date"))
    )
    return (
        with_trailing_aggregates(
            daily_totals, ["region"], "day", 6, earlier=F.sum("revenue")
        )
        .withColumn("revenue_7d", expr("coalesce(earlier, 0) + revenue"))
        .drop("day", "earlier")
    )


def ranked_customers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each customer's order count, revenue and overall revenue rank; ties share a rank."""
    totals = (
        revenue_orders(tables["orders"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            rounded_sum("total_amount", 2).alias("revenue"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
    customers = materialize(
        distinct_keys(tables["customers"], "customer_id")
        .join(totals, "customer_id", "left")
        .fillna({"order_count": 0, "revenue": 0.0})
    )
    revenue_histogram = customers.groupBy("revenue").agg(count("*").alias("customers"))
    ranks = with_running_aggregates(
        revenue_histogram, [], ["revenue"], richer=sum_after("customers")
    )
    return lookup_join(
        customers, ranks.selectExpr("revenue", "richer + 1 AS revenue_rank"), "revenue"
    )


def cohort_retention(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the share of each monthly signup cohort that ordered in each month from signup on."""
    customer_cohorts = (
        deduplicate_by_key(tables["customers"], "customer_id", "signup_date")
        .select("customer_id", trunc("signup_date", "month").alias("cohort_month"))
        .dropna()
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    months_since_signup = expr(
        "12 * (year(order_month) - year(cohort_month)) + month(order_month) - month(cohort_month)"
    )
    active_counts = (
        tables["orders"]
        .select("customer_id", trunc("order_date", "month").alias("order_month"))
        .distinct()
        .join(customer_cohorts, "customer_id")
        .filter("order_month >= cohort_month")
        .groupBy("cohort_month", months_since_signup.alias("months_since"))
        .agg(count("*").alias("active_customers"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
    )


def days_of_cover(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute days of stock cover per product, based on demand in the last 30 days of orders."""
    orders = tables["orders"]
    max_order_date = orders.agg(F.max("order_date")).scalar()
    recent_order_ids = distinct_keys(
        orders.filter(datediff(max_order_date, "order_date") < 30), "order_id"
    )
    demand = (
        lookup_join(
            tables["order_items"].filter("quantity > 0"),
            recent_order_ids,
            "order_id",
            "inner",
        )
        .distinct()
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_30d"))
    )
    return (
        deduplicate_by_key(tables["products"], "product_id", "stock_qty")
        .join(demand, "product_id", "left")
        .selectExpr(
            "product_id",
            "stock_qty",
            "coalesce(units_30d, 0) AS units_30d",
            "IF(stock_qty < 0, 0, stock_qty) * 30D / units_30d AS days_of_cover",
        )
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per day and customer region, with a trailing seven-day total."""
    return revenue_by_day(read_extracts(spark, data_dir))


DAILY_REVENUE_SQL = f"""
WITH {REVENUE_ORDERS_SQL},
regions AS (SELECT customer_id, min(region) AS region FROM landing_customers GROUP BY 1),
daily AS (
    SELECT order_date, region, count(*) AS order_count, sum(total_amount) AS revenue
    FROM revenue_orders LEFT JOIN regions USING (customer_id) GROUP BY 1, 2
)
SELECT *, sum(revenue) OVER (
    PARTITION BY region ORDER BY order_date RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7d
FROM daily
"""


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's order count, revenue and overall rank, to identify top customers."""
    return ranked_customers(read_extracts(spark, data_dir))


RANKED_CUSTOMERS_SQL = f"""
WITH {REVENUE_ORDERS_SQL},
totals AS (
    SELECT customer_id, count(total_amount) AS order_count,
           coalesce(round(sum(total_amount::VARCHAR::DECIMAL(38, 15)), 2), 0)::DOUBLE AS revenue,
           min(order_date) AS first_order, max(order_date) AS last_order
    FROM (SELECT DISTINCT customer_id FROM landing_customers WHERE customer_id IS NOT NULL)
    LEFT JOIN revenue_orders USING (customer_id) GROUP BY 1
)
SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank FROM totals
"""


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer retention by signup cohort."""
    return cohort_retention(read_extracts(spark, data_dir))


COHORT_RETENTION_SQL = """
WITH members AS (
    SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM landing_customers WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention
FROM members JOIN landing_orders USING (customer_id)
WHERE order_date >= cohort_month GROUP BY 1, 2, 3
"""


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days of stock cover per product at recent demand, to guide reordering."""
    return days_of_cover(read_extracts(spark, data_dir))


DAYS_OF_COVER_SQL = """
WITH recent AS (
    SELECT order_id FROM landing_orders
    WHERE order_date > (SELECT max(order_date) FROM landing_orders) - 30
),
lines AS (SELECT DISTINCT * FROM landing_order_items SEMI JOIN recent USING (order_id)),
stock AS (
    SELECT product_id, min(stock_qty) AS stock_qty FROM landing_products
    WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT product_id, stock_qty, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_30d,
       if(stock_qty < 0, 0, stock_qty)::DOUBLE * 30 / nullif(units_30d, 0) AS days_of_cover
FROM stock LEFT JOIN lines USING (product_id) GROUP BY 1, 2
"""
