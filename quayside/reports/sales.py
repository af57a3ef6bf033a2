"""Reports on the sales table. Non-finite amounts are excluded from all totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    datediff,
    desc,
    expr,
    grouping_id,
    when,
)

from quayside.functions.numbers import is_finite, rounded_sum
from quayside.operators.ordered import top_n_per_group
from quayside.operators.sales_lines import (
    DATED_SALES_SQL,
    SALES_ROWS_SQL,
    sales_rows,
    parse_dates,
)
from quayside.sources.datasets import read_dataset


def build_sales_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales by region, category and sub-category; `depth` counts a row's grouping columns."""
    dimensions = ("region", "category", "sub_category")
    # Pre-aggregate per customer so the rollup's fourfold expansion is not applied to the raw rows.
    per_customer = (
        sales.filter(is_finite("sales"))
        .groupBy(*dimensions, "customer_id")
        .agg(count("*").alias("row_count"), F.sum("sales").alias("total_sales"))
    )
    return (
        per_customer.rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            F.sum("row_count").alias("row_count"),
            expr("count(DISTINCT nullif(customer_id, '')) AS customer_count"),
            F.sum("total_sales").alias("total_sales"),
        )
        .select("depth", *dimensions, "row_count", "customer_count", "total_sales")
    )


def get_top_products(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the best-selling products per region and customer segment."""
    totals = (
        sales.filter(is_finite("sales") & (col("product_id") != ""))
        .groupBy("region", "segment", "product_id")
        .agg(
            count("*").alias("row_count"), rounded_sum("sales", 4).alias("total_sales")
        )
    )
    order_by = [desc("total_sales"), "product_id"]
    return top_n_per_group(totals, ["region", "segment"], order_by, limit).select(
        "region", "segment", "place", "product_id", "row_count", "total_sales"
    )


def compute_shipping_delays(sales: DataFrame) -> DataFrame:
    """Summarize days from order to shipment per shipping mode and region.

    Exact percentiles are computed from a histogram with one row per delay in days, which avoids
    collecting each group's rows.
    """
    group_cols = ("ship_mode", "region")
    delay = datediff("ship_date", "order_date")
    histogram = (
        parse_dates(sales)
        .groupBy(*group_cols, when(delay >= 0, delay).alias("days"))
        .agg(count("*").alias("n"))
        .withColumn("usable", expr("IF(days IS NULL, 0, n)"))
        .withColumns(
            {
                "at_or_below": F.sum("usable").over(
                    Window.partitionBy(*group_cols).orderBy("days")
                ),
                "all_usable": F.sum("usable").over(Window.partitionBy(*group_cols)),
            }
        )
    )
    agg_exprs = (
        "sum(usable) AS usable_rows",
        "sum(n - usable) AS unusable_rows",
        "try_divide(sum(days * n), sum(usable)) AS mean_days",
        "min(days) FILTER (WHERE 100 * at_or_below >= 50 * all_usable) AS median_days",
        "min(days) FILTER (WHERE 100 * at_or_below >= 95 * all_usable) AS p95_days",
    )
    return histogram.groupBy(*group_cols).agg(*map(expr, agg_exprs))


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_rows(read_dataset(spark, data_dir, "sales_csv_lines"))


def csv_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by region, category and sub-category, with subtotals and a grand total."""
    return build_sales_rollup(_read_sales(spark, data_dir))


SALES_ROLLUP_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT (3 - bit_count(grouping(region, category, sub_category)))::INTEGER AS depth,
       region, category, sub_category, count(*) AS row_count,
       count(DISTINCT nullif(customer_id, '')) AS customer_count, sum(sales) AS total_sales
FROM sales_rows WHERE isfinite(sales)
GROUP BY ROLLUP (region, category, sub_category) HAVING count(*) > 0
"""


def csv_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten best-selling products per region and customer segment."""
    return get_top_products(_read_sales(spark, data_dir))


TOP_PRODUCTS_SQL = f"""
WITH {SALES_ROWS_SQL},
totals AS (
    SELECT region, segment, product_id, count(*) AS row_count,
           round(sum(sales::VARCHAR::DECIMAL(38, 15)), 4)::DOUBLE AS total_sales
    FROM sales_rows WHERE isfinite(sales) AND product_id <> '' GROUP BY 1, 2, 3
)
SELECT region, segment, (row_number() OVER best_first)::INTEGER AS place,
       product_id, row_count, total_sales
FROM totals
WINDOW best_first AS (PARTITION BY region, segment ORDER BY total_sales DESC, product_id)
QUALIFY place <= 10
"""


def csv_shipping_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days from order to shipment by shipping mode and region."""
    return compute_shipping_delays(_read_sales(spark, data_dir))


SHIPPING_DELAYS_SQL = f"""
WITH {DATED_SALES_SQL},
delays AS (
    SELECT *, if(ship_date >= order_date, ship_date - order_date, NULL)::INTEGER AS days
    FROM dated_sales
),
routes AS (
    SELECT ship_mode, region, count(days) AS usable_rows, count(*) - count(days) AS unusable_rows,
           avg(days) AS mean_days, list(days ORDER BY days NULLS LAST) AS ordered
    FROM delays GROUP BY 1, 2
)
SELECT * EXCLUDE (ordered), ordered[(50 * usable_rows + 99) // 100] AS median_days,
       ordered[(95 * usable_rows + 99) // 100] AS p95_days
FROM routes
"""
