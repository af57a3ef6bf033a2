"""Commands for text files, sales exports and customer files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.errors import JobFailed
from quayside.operators.sales_lines import sales_rows
from quayside.plans import (
    customer_feed,
    sales_by_month,
    sales_load,
    sales_merge,
    sales_publish,
    sales_star,
    text_upper,
)
from quayside.sources.text_files import read_lines
from quayside.streaming import arrivals
from quayside.streaming.runner import StreamOptions


def load_sales(
    spark: SparkSession, input_path: str, table: str, strict: bool = False
) -> DataFrame | None:
    """Append sales CSV files to a table, and their invalid lines to TABLE_rejects.

    With --strict, any file with an invalid line is skipped entirely and the command fails.
    """
    if not strict:
        return sales_load.load_sales(spark, input_path, table)
    files = sales_load.load_sales_strictly(spark, input_path, table)
    invalid_files = files.filter("first_bad_line IS NOT NULL")
    if first_invalid := invalid_files.orderBy("file_name").first():
        raise JobFailed(
            f"Files not loaded: {invalid_files.count()}, the first being {first_invalid.file_name} "
            f"(line {first_invalid.first_bad_line}). All others were appended."
        )
    return files


def merge_sales(
    spark: SparkSession, input_path: str, table: str, compact: bool = False
) -> None:
    """Upsert sales CSV files into a table by row_id, so corrections replace earlier rows.

    With --compact, the table is compacted after the merge to speed up reads.
    """
    sales_table = sales_merge.merge_sales(read_lines(spark, input_path), table)
    if compact:
        sales_table.compact()


def store_months(spark: SparkSession, input_path: str, table: str) -> None:
    """Overwrite only the order-month partitions that have rows in the sales CSV files."""
    sales_by_month.overwrite_month_partitions(
        sales_rows(read_lines(spark, input_path)), table
    )


def load_star(spark: SparkSession, input_path: str, database: str) -> None:
    """Load sales CSV files into a fact table and its customer, place and product dimensions."""
    sales_star.load_star_schema(read_lines(spark, input_path), database)


def publish_sales(spark: SparkSession, input_path: str, topic: str) -> None:
    """Publish sales CSV rows to a topic to backfill the streams."""
    sales_publish.publish_sales(read_lines(spark, input_path), topic)


def watch_sales(
    spark: SparkSession, folder: str, table: str, every: str | None = None
) -> StreamingQuery:
    """Watch a folder and append each new sales CSV file to a table exactly once."""
    return arrivals.start_sales_arrivals(spark, folder, table, StreamOptions(every))


def transfer_customers(
    spark: SparkSession, folder: str, table: str, every: str | None = None
) -> StreamingQuery:
    """Watch a folder and append each new Parquet customer file to a table exactly once."""
    return arrivals.start_customer_transfer(spark, folder, table, StreamOptions(every))


def merge_customers(
    spark: SparkSession,
    feed_path: str,
    table: str,
    extract: str | None = None,
    compact: bool = False,
) -> None:
    """Merge the Parquet customer feed into a table with one current row per customer.

    With --extract, the table is first reinitialised from that full extract. With --compact, the
    table is compacted after the merge to speed up reads.
    """
    customers = customer_feed.CurrentCustomers(spark, table)
    if extract:
        customers.start_from(spark.read.parquet(extract))
    customers.merge(spark.read.parquet(feed_path))
    if compact:
        customers.table.compact()


def store_history(spark: SparkSession, feed_path: str, table: str) -> None:
    """Rebuild the customer history table from the full Parquet customer feed."""
    customer_feed.write_customer_history(spark.read.parquet(feed_path), table)


COMMANDS = (
    text_upper.upper_case_files,
    load_sales,
    merge_sales,
    store_months,
    load_star,
    publish_sales,
    watch_sales,
    transfer_customers,
    merge_customers,
    store_history,
)
