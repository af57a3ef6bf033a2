"""Tables built from order lines: validated lines with a quarantine table, and a wide fact table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, split, struct, when

from quayside.functions.numbers import is_finite
from quayside.operators.extracts import (
    AMOUNT_TOLERANCE,
    distinct_keys,
    deduplicate_by_key,
)
from quayside.operators.joins import distinct_lookup_join, lookup_join
from quayside.operators.reuse import cached
from quayside.schemas import ORDER_ITEMS_SCHEMA, Schema
from quayside.sources.datasets import read_extracts
from quayside.sources.partitioning import by_order_month
from quayside.sources.scratch import create_scratch_database
from quayside.sources.tables import Table

QUARANTINED_LINE_SCHEMA: Schema = ORDER_ITEMS_SCHEMA | {"reasons": "array<string>"}
ORDER_LINE_FACT_SCHEMA: Schema = ORDER_ITEMS_SCHEMA | {
    "order_date": "date",
    "status": "string",
    "customer_id": "bigint",
    "region": "string",
    "is_premium": "boolean",
    "category": "string",
}


def validate_order_lines(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the distinct order lines with `faults`, a comma-separated list of failed checks."""
    lines = items.distinct()
    # Wrap the id in a struct so Spark infers no null filter on this branch and both branches
    # can reuse the shuffle above.
    item_key = struct("item_id").alias("item")
    conflicting_keys = (
        lines.groupBy("item_id")
        .agg(count("item_id").alias("versions"))
        .filter("versions > 1")
        .select(item_key, "versions")
    )
    match_flag = lit(True)
    lines = lookup_join(lines.select("*", item_key), conflicting_keys, "item")
    lines = lookup_join(
        lines,
        distinct_keys(orders, "order_id").withColumn("order", match_flag),
        "order_id",
    )
    known_products = distinct_keys(products, "product_id").withColumn(
        "product", match_flag
    )
    lines = lookup_join(lines, known_products, "product_id")

    has_valid_numbers = (
        col("quantity").isNotNull() & is_finite("unit_price") & is_finite("line_total")
    )
    difference = F.abs(col("line_total") - col("quantity") * col("unit_price"))
    failure_conditions = {
        "NULL_KEY": col("item_id").isNull(),
        "CONFLICTING_KEY": col("versions").isNotNull(),
        "UNKNOWN_ORDER": col("order").isNull(),
        "UNKNOWN_PRODUCT": col("product").isNull(),
        "BAD_NUMBER": ~has_valid_numbers.eqNullSafe(True),
        "WRONG_TOTAL": has_valid_numbers & (difference > AMOUNT_TOLERANCE),
    }
    failed_checks = concat_ws(
        ",", *(when(condition, name) for name, condition in failure_conditions.items())
    )
    return lines.select(*ORDER_ITEMS_SCHEMA, failed_checks.alias("faults"))


def load_valid_order_lines(extracts: Mapping[str, DataFrame], table: str) -> None:
    """Overwrite `table` with the valid order lines and `<table>_quarantine` with the rest."""
    validated = validate_order_lines(
        extracts["order_items"], extracts["orders"], extracts["products"]
    )
    spark = validated.sparkSession
    with cached(validated):
        invalid = validated.filter("faults != ''").withColumn(
            "reasons", split("faults", ",")
        )
        Table(spark, f"{table}_quarantine", QUARANTINED_LINE_SCHEMA).replace(invalid)
        Table(spark, table, ORDER_ITEMS_SCHEMA).replace(validated.filter("faults = ''"))


def enrich_order_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add order, customer and product attributes to each distinct order line.

    The lookups never drop or duplicate a line. Customers are joined to orders first, which saves
    one join on the order lines, by far the largest input.
    """
    orders = deduplicate_by_key(
        tables["orders"], "order_id", "order_date", "status", "customer_id"
    )
    customers = deduplicate_by_key(
        tables["customers"], "customer_id", "region", "is_premium"
    )
    products = deduplicate_by_key(tables["products"], "product_id", "category")
    orders = lookup_join(orders, customers, "customer_id")
    lines = distinct_lookup_join(tables["order_items"], orders, "order_id")
    return lookup_join(lines, products, "product_id").select(*ORDER_LINE_FACT_SCHEMA)


def write_order_line_facts(tables: Mapping[str, DataFrame], table: str) -> None:
    """Overwrite the fact table, with one partition per order month and one for undated lines."""
    lines = enrich_order_lines(tables)
    fact_table = Table(
        lines.sparkSession, table, ORDER_LINE_FACT_SCHEMA, by_order_month()
    )
    fact_table.replace(fact_table.clustered(lines))


def order_items_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined order lines, each with all of its rejection reasons."""
    table = f"{create_scratch_database(spark)}.order_items"
    load_valid_order_lines(read_extracts(spark, data_dir), table)
    return spark.table(f"{table}_quarantine")


QUARANTINED_LINES_SQL = """
WITH lines AS (
    SELECT *, count(item_id) OVER (PARTITION BY item_id) AS versions,
           coalesce(quantity IS NOT NULL AND isfinite(unit_price) AND isfinite(line_total), false)
               AS has_numbers
    FROM (SELECT DISTINCT * FROM landing_order_items)
),
tested AS (
    SELECT * EXCLUDE (versions, has_numbers), [
        if(item_id IS NULL, 'NULL_KEY', NULL),
        if(versions > 1, 'CONFLICTING_KEY', NULL),
        if(order_id IN (SELECT order_id FROM landing_orders), NULL, 'UNKNOWN_ORDER'),
        if(product_id IN (SELECT product_id FROM landing_products), NULL, 'UNKNOWN_PRODUCT'),
        if(has_numbers, NULL, 'BAD_NUMBER'),
        if(has_numbers AND abs(line_total - quantity * unit_price) > 0.005, 'WRONG_TOTAL', NULL)
    ] AS tests
    FROM lines
)
SELECT * EXCLUDE (tests), list_filter(tests, lambda test: test IS NOT NULL) AS reasons
FROM tested WHERE list_count(tests) > 0
"""


def order_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per order line, so that reports need no joins."""
    table = f"{create_scratch_database(spark)}.order_line_facts"
    write_order_line_facts(read_extracts(spark, data_dir), table)
    return spark.table(table).select(*ORDER_LINE_FACT_SCHEMA)


ORDER_LINE_FACTS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM landing_order_items),
o AS (
    SELECT order_id, min(order_date) AS order_date, min(status) AS status,
           min(customer_id) AS customer_id
    FROM landing_orders GROUP BY 1
),
c AS (
    SELECT customer_id, min(region) AS region, min(is_premium) AS is_premium
    FROM landing_customers GROUP BY 1
),
p AS (SELECT product_id, min(category) AS category FROM landing_products GROUP BY 1)
SELECT lines.*, order_date, status, o.customer_id, region, is_premium, category
FROM lines LEFT JOIN o USING (order_id) LEFT JOIN c USING (customer_id)
LEFT JOIN p USING (product_id)
"""
