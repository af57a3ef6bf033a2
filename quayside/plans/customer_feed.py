"""Maintain current customer records and their SCD Type 2 history from customer feed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when

from quayside.operators.extracts import deduplicate_by_key
from quayside.operators.ordered import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from quayside.schemas import CUSTOMER_FEED_SCHEMA, CUSTOMERS_SCHEMA, Schema
from quayside.sources.datasets import split_into_two_batches, read_dataset, read_extract
from quayside.sources.scratch import create_scratch_database
from quayside.sources.tables import Table
from quayside.sources.upsert import append_missing
from quayside.sources.versioned import VersionedTable

ATTRIBUTES_SCHEMA: Schema = {
    name: sql_type
    for name, sql_type in CUSTOMERS_SCHEMA.items()
    if name != "customer_id"
}
CUSTOMER_VERSION_SCHEMA: Schema = (
    {"customer_id": "bigint", "version_no": "int"}
    | ATTRIBUTES_SCHEMA
    | {"valid_from": "timestamp", "valid_to": "timestamp"}
)

# Sort key for a customer's feed rows; greater values are more recent.
_RECENCY_COLUMNS = ("exported_at", "file_name", "row_no")


class CurrentCustomers:
    """A table with one row per customer, including lineage to its source feed row.

    Rows with a null customer ID are written to `<table>_rejects`.
    """

    def __init__(self, spark: SparkSession, table: str):
        self.table = VersionedTable(
            spark, table, CUSTOMER_FEED_SCHEMA, ["customer_id"], _RECENCY_COLUMNS
        )
        self.rejects = Table(spark, f"{table}_rejects", CUSTOMER_FEED_SCHEMA)

    def start_from(self, extract_df: DataFrame) -> None:
        """Overwrite both tables from a full extract, which is treated as older than any feed row."""
        null_lineage = {name: lit(None) for name in _RECENCY_COLUMNS}
        self.rejects.replace(
            extract_df.filter("customer_id IS NULL").withColumns(null_lineage)
        )
        customers_df = deduplicate_by_key(extract_df, "customer_id", *ATTRIBUTES_SCHEMA)
        self.table.replace(customers_df.withColumns(null_lineage))

    def merge(self, feed_df: DataFrame) -> None:
        """Upsert the latest record for each customer. Safe for late-arriving and replayed files."""
        append_missing(
            self.rejects, feed_df.filter("customer_id IS NULL"), ["file_name", "row_no"]
        )
        self.table.merge(feed_df.filter("customer_id IS NOT NULL"))


def build_customer_versions(feed_df: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 history, with version numbers and validity periods."""
    states_df = (
        feed_df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", col("exported_at").alias("valid_from"))
        .agg(
            max_by(struct(*ATTRIBUTES_SCHEMA), struct("file_name", "row_no")).alias(
                "state"
            )
        )
    )
    window_keys = (["customer_id"], ["valid_from"])
    changes_df = (
        with_running_aggregates(
            states_df, *window_keys, previous=max_before(struct("valid_from", "state"))
        )
        .filter("previous.state IS DISTINCT FROM state")
        .drop("previous")
    )
    versions_df = with_running_aggregates(
        changes_df,
        *window_keys,
        earlier=sum_before(lit(1)),
        valid_to=min_after("valid_from"),
    )
    return versions_df.selectExpr(
        "customer_id",
        "CAST(earlier + 1 AS int) AS version_no",
        "state.*",
        "valid_from",
        "valid_to",
    )


def write_customer_history(feed_df: DataFrame, table: str) -> None:
    """Rebuild the history table from the whole feed, since a late file can renumber versions."""
    Table(feed_df.sparkSession, table, CUSTOMER_VERSION_SCHEMA).replace(
        build_customer_versions(feed_df)
    )


def customer_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed files and return each customer's current record with its merge `action`."""
    extract_df = read_extract(spark, data_dir, "customers")
    customers = CurrentCustomers(spark, f"{create_scratch_database(spark)}.customers")
    customers.start_from(extract_df)
    for batch_df in split_into_two_batches(
        read_dataset(spark, data_dir, "customer_feed")
    ):
        customers.merge(batch_df)

    state = struct(*ATTRIBUTES_SCHEMA)
    initial_df = deduplicate_by_key(extract_df, "customer_id", *ATTRIBUTES_SCHEMA)
    action = (
        when(col("before").isNull(), "INSERTED")
        .when(col("before").eqNullSafe(state), "UNCHANGED")
        .otherwise("UPDATED")
    )
    return (
        customers.table.read()
        .join(
            initial_df.select("customer_id", state.alias("before")),
            "customer_id",
            "left",
        )
        .select(*CUSTOMERS_SCHEMA, action.alias("action"))
    )


CURRENT_CUSTOMERS_SQL = """
WITH starting AS (
    SELECT customer_id, {name: min(name), email: min(email), region: min(region),
                         signup_date: min(signup_date), is_premium: min(is_premium)} AS state
    FROM landing_customers WHERE customer_id IS NOT NULL GROUP BY 1
),
newest AS (
    SELECT customer_id, first(struct_pack(name, email, region, signup_date, is_premium)
                              ORDER BY exported_at DESC, file_name DESC, row_no DESC) AS state
    FROM customer_feed WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT customer_id, unnest(coalesce(newest.state, starting.state)),
       CASE WHEN starting.state IS NULL THEN 'INSERTED'
            WHEN coalesce(newest.state, starting.state) IS DISTINCT FROM starting.state
            THEN 'UPDATED' ELSE 'UNCHANGED' END AS action
FROM starting FULL JOIN newest USING (customer_id)
"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer versions and validity periods, which a full overwrite would lose."""
    table = f"{create_scratch_database(spark)}.customer_history"
    write_customer_history(read_dataset(spark, data_dir, "customer_feed"), table)
    return spark.table(table)


CUSTOMER_VERSIONS_SQL = """
WITH states AS (
    SELECT customer_id, make_timestamp(epoch_us(exported_at)) AS valid_from,
           first(struct_pack(name, email, region, signup_date, is_premium)
                 ORDER BY file_name DESC, row_no DESC) AS state
    FROM customer_feed WHERE customer_id IS NOT NULL GROUP BY 1, 2
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, (row_number() OVER timeline)::INTEGER AS version_no, state.*, valid_from,
       lead(valid_from) OVER timeline AS valid_to
FROM changes WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from)
"""
