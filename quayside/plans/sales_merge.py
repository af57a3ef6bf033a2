"""Merging sales exports by `row_id`, so that corrections replace rows instead of piling up."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.reuse import cached
from quayside.operators.sales_lines import (
    SALES_ROWS_SQL,
    get_valid_sales,
    validate_lines,
    get_rejected_lines,
)
from quayside.schemas import REJECTED_LINE_SCHEMA, SALES_SCHEMA, Schema
from quayside.sources.datasets import split_into_two_batches, read_dataset
from quayside.sources.scratch import create_scratch_database
from quayside.sources.tables import Table
from quayside.sources.upsert import append_missing
from quayside.sources.versioned import VersionedTable

_LINEAGE_SCHEMA: Schema = {"file_name": "string", "line_no": "bigint"}
CURRENT_SALE_SCHEMA: Schema = SALES_SCHEMA | _LINEAGE_SCHEMA


def merge_sales(lines: DataFrame, table: str) -> VersionedTable:
    """Upsert the valid `lines` into `table`, and quarantine the rest in `<table>_rejects`.

    File names sort by export date, so the latest record is chosen by file name, then line number.
    The merge is idempotent, and files may be merged in any order.
    """
    spark = lines.sparkSession
    sales_table = VersionedTable(
        spark, table, CURRENT_SALE_SCHEMA, key=["row_id"], version=[*_LINEAGE_SCHEMA]
    )
    rejects_table = Table(spark, f"{table}_rejects", REJECTED_LINE_SCHEMA)
    with cached(validate_lines(lines)) as validated:
        append_missing(
            rejects_table, get_rejected_lines(validated), key=[*_LINEAGE_SCHEMA]
        )
        sales_table.merge(get_valid_sales(validated))
    return sales_table


def csv_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each `row_id` after applying corrections."""
    table = f"{create_scratch_database(spark)}.current_sales"
    for batch in split_into_two_batches(
        read_dataset(spark, data_dir, "sales_csv_lines")
    ):
        merge_sales(batch, table)
    return spark.table(table).select(*CURRENT_SALE_SCHEMA)


CURRENT_SALES_SQL = f"""
WITH {SALES_ROWS_SQL}
SELECT * FROM sales_rows
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY file_name DESC, line_no DESC) = 1
"""
