"""Splitting the flat sales exports into facts and three dimensions with stable surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from quayside.operators.joins import broadcast_if_small, lookup_join
from quayside.operators.ordered import sum_before, with_running_aggregates
from quayside.operators.reuse import materialize
from quayside.operators.sales_lines import SALES_ROWS_SQL, data_lines, validate_lines
from quayside.schemas import REJECTED_LINE_SCHEMA, SALES_SCHEMA, Schema
from quayside.session import run_concurrently
from quayside.sources.datasets import read_dataset
from quayside.sources.scratch import create_scratch_database
from quayside.sources.tables import Table
from quayside.sources.upsert import append_missing

# The natural key columns of each dimension.
DIMENSIONS = {
    "customer": ["customer_id", "customer_name", "segment"],
    "place": ["country", "city", "state", "postal_code", "region"],
    "product": ["product_id", "category", "sub_category", "product_name"],
}
_LINEAGE_SCHEMA: Schema = {"file_name": "string", "line_no": "bigint"}
SALES_FACT_SCHEMA: Schema = (
    _LINEAGE_SCHEMA
    | {
        name: SALES_SCHEMA[name]
        for name in ("row_id", "order_id", "order_date", "ship_date", "ship_mode")
    }
    | {f"{dimension}_key": "bigint" for dimension in DIMENSIONS}
    | {"sales": "double"}
)


def load_star_schema(lines: DataFrame, database: str) -> None:
    """Incrementally load the new files in `lines` into `sales_facts` and `<dimension>_dim`.

    Surrogate keys are assigned from 1 in order of first appearance, by file name and line number,
    and never change. Invalid lines go to `sales_rejects`. The facts are written last, so an
    interrupted run is safe to retry.
    """
    spark = lines.sparkSession
    fact_table = Table(spark, f"{database}.sales_facts", SALES_FACT_SCHEMA)
    rejects_table = Table(spark, f"{database}.sales_rejects", REJECTED_LINE_SCHEMA)
    with fact_table.exclusively():
        loaded_files = broadcast_if_small(
            fact_table.read().select("file_name").distinct()
        )
        parsed = materialize(
            data_lines(
                validate_lines(lines.join(loaded_files, "file_name", "left_anti"))
            )
        )
        append_missing(
            rejects_table, parsed.filter("reason IS NOT NULL"), [*_LINEAGE_SCHEMA]
        )
        sales = facts = parsed.filter("reason IS NULL")
        dimension_dfs = run_concurrently(
            spark, lambda name: _extend_dimension(database, name, sales), DIMENSIONS
        )
        for dimension_df, join_keys in zip(dimension_dfs, DIMENSIONS.values()):
            facts = lookup_join(facts, dimension_df, join_keys)
        fact_table.append(facts)


def _extend_dimension(database: str, dimension: str, sales: DataFrame) -> DataFrame:
    """Append the new dimension members found in `sales` and return the full dimension."""
    surrogate_key = f"{dimension}_key"
    natural_key = DIMENSIONS[dimension]
    schema = {surrogate_key: "bigint"} | {
        name: SALES_SCHEMA[name] for name in natural_key
    }
    table = Table(sales.sparkSession, f"{database}.{dimension}_dim", schema)
    members = sales.groupBy(*natural_key).agg(
        F.min(struct(*_LINEAGE_SCHEMA)).alias("first")
    )
    new_members = members.join(table.read(), natural_key, "left_anti")
    numbered = with_running_aggregates(
        new_members, [], ["first"], earlier=sum_before(lit(1))
    )
    table.append(
        numbered.withColumn(surrogate_key, col("earlier") + table.read().count() + 1)
    )
    return table.read()


def csv_sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales in two batches split by year and return the facts with their dimension keys."""
    database = create_scratch_database(spark)
    lines = read_dataset(spark, data_dir, "sales_csv_lines")
    for file_filter in ("file_name < 'sales_2024'", "file_name >= 'sales_2024'"):
        load_star_schema(lines.filter(file_filter), database)
    return spark.table(f"{database}.sales_facts")


SALES_FACTS_SQL = f"""
WITH {SALES_ROWS_SQL},
placed AS (SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS place FROM sales_rows),
firsts AS (
    SELECT *, min(place) OVER (PARTITION BY customer_id, customer_name, segment) AS customer_at,
           min(place) OVER (PARTITION BY country, city, state, postal_code, region) AS place_at,
           min(place) OVER (PARTITION BY product_id, category, sub_category, product_name)
               AS product_at
    FROM placed
)
SELECT file_name, line_no, row_id, order_id, order_date, ship_date, ship_mode,
       dense_rank() OVER (ORDER BY customer_at) AS customer_key,
       dense_rank() OVER (ORDER BY place_at) AS place_key,
       dense_rank() OVER (ORDER BY product_at) AS product_key, sales
FROM firsts
"""
