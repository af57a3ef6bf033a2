"""Appending sales exports to the typed sales table, with line-level or file-level rejection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from quayside.conventions import FAILED, SUCCESS
from quayside.operators.joins import broadcast_if_small
from quayside.operators.reuse import materialize
from quayside.operators.sales_lines import (
    SALES_ROWS_SQL,
    get_valid_sales,
    data_lines,
    is_data_line,
    validate_lines,
    get_rejected_lines,
)
from quayside.schemas import REJECTED_LINE_SCHEMA, SALES_SCHEMA
from quayside.sources.datasets import read_dataset
from quayside.sources.scratch import create_scratch_database
from quayside.sources.tables import Table
from quayside.sources.text_files import read_lines


def load_sales(spark: SparkSession, input_path: str, table: str) -> None:
    """Append the valid lines of the CSV files at `input_path`; the rest go to `<table>_rejects`."""
    sales_table = Table(spark, table, SALES_SCHEMA)
    rejects_table = Table(spark, f"{table}_rejects", REJECTED_LINE_SCHEMA)
    lines = data_lines(validate_lines(read_lines(spark, input_path)))
    sales_table.append_diverting(lines, col("reason").isNotNull(), rejects_table)


def load_sales_strictly(spark: SparkSession, input_path: str, table: str) -> DataFrame:
    """Validate the CSV files at `input_path` and load them with `append_valid_files`."""
    return append_valid_files(validate_lines(read_lines(spark, input_path)), table)


def append_valid_files(validated: DataFrame, table: str) -> DataFrame:
    """Append the validated lines, skipping any file that contains an invalid line.

    Returns one row per file with `status`, `rows_appended` and `first_bad_line`.
    """
    is_invalid_line = is_data_line() & col("reason").isNotNull()
    file_stats = materialize(
        validated.groupBy("file_name").agg(
            count_if(is_data_line()).alias("data_lines"),
            F.min(when(is_invalid_line, col("line_no"))).alias("first_bad_line"),
        )
    )
    is_valid_file = col("first_bad_line").isNull()
    invalid_files = broadcast_if_small(
        file_stats.filter(~is_valid_file).select("file_name")
    )
    sales_table = Table(validated.sparkSession, table, SALES_SCHEMA)
    sales_table.append(
        get_valid_sales(validated).join(invalid_files, "file_name", "left_anti")
    )
    return file_stats.select(
        "file_name",
        when(is_valid_file, SUCCESS).otherwise(FAILED).alias("status"),
        when(is_valid_file, col("data_lines")).otherwise(0).alias("rows_appended"),
        "first_bad_line",
    )


def csv_sales_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of each sales export when any invalid line fails the whole file."""
    validated = validate_lines(read_dataset(spark, data_dir, "sales_csv_lines"))
    return append_valid_files(validated, f"{create_scratch_database(spark)}.sales")


FILE_OUTCOMES_SQL = f"""
WITH {SALES_ROWS_SQL},
files AS (
    SELECT file_name, count(line_no) AS data_lines,
           min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line
    FROM (SELECT DISTINCT file_name FROM sales_csv_lines) LEFT JOIN judged USING (file_name)
    GROUP BY 1
)
SELECT file_name, if(first_bad_line IS NULL, 'SUCCESS', 'FAILED') AS status,
       if(first_bad_line IS NULL, data_lines, 0) AS rows_appended, first_bad_line
FROM files
"""


def csv_sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected sales line with its file, line number and reason, so it can be fixed."""
    rejects_table = Table(
        spark, f"{create_scratch_database(spark)}.sales_rejects", REJECTED_LINE_SCHEMA
    )
    rejects_table.append(
        get_rejected_lines(
            validate_lines(read_dataset(spark, data_dir, "sales_csv_lines"))
        )
    )
    return rejects_table.read()


REJECTED_LINES_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT file_name, line_no, line, reason FROM judged WHERE reason IS NOT NULL
"""
