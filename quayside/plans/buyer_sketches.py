"""Distinct buyers per category and month, stored as HyperLogLog sketches for period rollups."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring_index,
    trunc,
)

from quayside.functions.numbers import SKETCH_BITS
from quayside.schemas import Schema
from quayside.sources.datasets import read_extracts
from quayside.sources.scratch import create_scratch_database
from quayside.sources.tables import Table

BUYER_SKETCH_SCHEMA: Schema = {
    "category": "string",
    "month": "date",
    "buyers": "binary",
}


def merge_buyer_sketches(extracts: Mapping[str, DataFrame], table: str) -> None:
    """Merge a batch's buyers into the stored sketches. Adding the same buyer is idempotent."""
    categories_df = (
        extracts["products"].select("product_id", "category").dropna().distinct()
    )
    order_categories_df = (
        extracts["order_items"]
        .join(categories_df, "product_id")
        .select("order_id", "category")
    )
    month = trunc("order_date", "month").alias("month")
    buyers_df = extracts["orders"].select("order_id", "customer_id", month).dropna()
    # Deduplicate both sides so that duplicate rows for an order ID do not fan out in the join.
    batch_sketches_df = (
        order_categories_df.distinct()
        .join(buyers_df.distinct(), "order_id")
        .groupBy("category", "month")
        .agg(hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
    )
    sketch_table = Table(batch_sketches_df.sparkSession, table, BUYER_SKETCH_SCHEMA)
    with sketch_table.exclusively():
        grouped = (
            sketch_table.read()
            .unionByName(batch_sketches_df)
            .groupBy("category", "month")
        )
        sketch_table.replace(grouped.agg(hll_union_agg("buyers").alias("buyers")))


def estimate_distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and `period`: each month as `yyyy-MM`, plus `ALL`."""
    periods = array(substring_index(col("month").cast("string"), "-", 2), lit("ALL"))
    return (
        sketches_df.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"))
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct buyer counts per category, by month and for all time."""
    table = f"{create_scratch_database(spark)}.buyer_sketches"
    merge_buyer_sketches(read_extracts(spark, data_dir), table)
    return estimate_distinct_buyers(spark.table(table))
