"""Sales with parsed dates, partitioned by order month for per-month reads and overwrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from quayside.functions.numbers import finite_sum
from quayside.operators.sales_lines import DATED_SALES_SQL, sales_rows, parse_dates
from quayside.schemas import SALES_SCHEMA, Schema
from quayside.sources.datasets import read_dataset
from quayside.sources.partitioning import by_order_month
from quayside.sources.scratch import create_scratch_database
from quayside.sources.tables import Table

DATED_SALE_SCHEMA: Schema = SALES_SCHEMA | {"order_date": "date", "ship_date": "date"}


def overwrite_month_partitions(sales: DataFrame, table: str) -> None:
    """Overwrite only the month partitions present in `sales`; undated rows share one partition."""
    target = Table(sales.sparkSession, table, DATED_SALE_SCHEMA, by_order_month())
    target.replace_partitions(target.clustered(parse_dates(sales)))


def csv_sales_month_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row counts, order counts and sales totals from the partitioned sales table."""
    table = f"{create_scratch_database(spark)}.sales_by_month"
    overwrite_month_partitions(
        sales_rows(read_dataset(spark, data_dir, "sales_csv_lines")), table
    )
    return (
        spark.table(table)
        .groupBy("order_month")
        .agg(
            count("*").alias("row_count"),
            expr("count(DISTINCT nullif(order_id, '')) AS order_count"),
            expr("count_if(ship_date IS NULL) AS no_ship_date"),
            finite_sum("sales").alias("finite_sales"),
        )
    )


MONTH_SUMMARY_SQL = f"""
WITH {DATED_SALES_SQL}
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS row_count,
       count(DISTINCT nullif(order_id, '')) AS order_count,
       count(*) - count(ship_date) AS no_ship_date,
       coalesce(sum(sales) FILTER (isfinite(sales)), 0) AS finite_sales
FROM dated_sales GROUP BY 1
"""
