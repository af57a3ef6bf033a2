"""Test physical plan properties that query results on small inputs cannot reveal."""

import re

import pytest
from pyspark.sql import DataFrame

from quayside.cli.queries import get_query_registry

pytestmark = pytest.mark.usefixtures("like_a_cluster")

QUERIES = get_query_registry()
REPORTS = [name for name, query in QUERIES.items() if ".reports." in query.__module__]


def get_formatted_plan(df: DataFrame) -> str:
    query_execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, odd_dir, monkeypatch, name):
    plans = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        plans.append(get_formatted_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    plans.append(get_formatted_plan(QUERIES[name](spark, odd_dir)))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", "".join(plans))


@pytest.mark.parametrize(
    "name, unread",
    [
        ("approx_delivery_lag", "payload"),
        ("load_run_summary", "error_message"),
        ("landing_orphans", "line_total"),
        ("signup_cohort_retention", "email"),
        ("bucket_inventory", "delivered_at"),
    ],
)
def test_unused_columns_are_pruned(spark, odd_dir, name, unread):
    read_schemas = re.findall(
        "ReadSchema: .*", get_formatted_plan(QUERIES[name](spark, odd_dir))
    )
    assert read_schemas and not any(unread in schema for schema in read_schemas)


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("load_error_causes", "EqualTo(status,FAILED)"),
        ("csv_header_check", "EqualTo(line_no,1)"),
        ("stock_cover", "GreaterThan(quantity,0)"),
        ("trigger_decisions", "EqualTo(object_name,landing/complete.txt)"),
    ],
)
def test_filters_are_pushed_down(spark, odd_dir, name, pushed):
    assert pushed in get_formatted_plan(QUERIES[name](spark, odd_dir))
