"""Tests that multi-step jobs tolerate losing all executor state between steps."""

import pytest
from pyspark.sql import SparkSession

from quayside.sources.tables import Table
from tests.support import assert_matches_sql
from tests.test_queries_match_sql import SQL_BY_QUERY

QUERIES_BY_NAME = {query.__name__: query for query in SQL_BY_QUERY}


def simulate_executor_loss(spark: SparkSession) -> None:
    """Unregister all shuffle output and remove all cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "csv_sales_upsert",
        "customer_history",
        "customer_identity_clusters",
        "order_items_quarantine",
        "stream_dead_letter_split",
        "stream_windowed_sales",
    ],
)
def test_query_matches_sql_after_executor_loss(
    spark, odd_dir, like_a_cluster, monkeypatch, name
):
    def inject_executor_loss_after(cls: type, method_name: str) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(*args):
            result = original_method(*args)
            simulate_executor_loss(spark)
            return result

        monkeypatch.setattr(cls, method_name, wrapper)

    inject_executor_loss_after(type(spark.range(0)), "checkpoint")
    inject_executor_loss_after(Table, "_write")
    inject_executor_loss_after(Table, "partitions_of")
    query = QUERIES_BY_NAME[name]
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)
