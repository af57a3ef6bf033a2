"""Test the denormalized order lines' shuffles and output on synthetic dirty and skewed input."""

import math
from datetime import date

import pytest
from pyspark.sql import DataFrame

from quayside.plans.order_lines import enrich_order_lines
from quayside.schemas import WAREHOUSE_TABLES
from tests.support import assert_same_rows, get_final_plan, make_dataframe

pytestmark = pytest.mark.usefixtures("like_a_cluster")

ORDER_DATE = date(2025, 3, 1)
ORDER_ATTRIBUTES = {
    1: (ORDER_DATE, "pending", 7, "North", False),
    2: (None, "shipped", None, None, None),
}


def make_denormalized_order_lines(spark, order_items: list[tuple]) -> DataFrame:
    rows_by_table = {
        "customers": [
            (7, None, None, "South", None, False),
            (7, None, None, "North", None, True),
        ],
        "products": [(5, None, "Garden", None, None), (None, None, "Toys", None, None)],
        "orders": [
            (1, 8, ORDER_DATE, "shipped", None, None),
            (1, 7, None, "pending", None, None),
            (2, None, None, "shipped", None, None),
            (None, 7, ORDER_DATE, "returned", None, None),
        ],
        "order_items": order_items,
    }
    return enrich_order_lines(
        {
            name: make_dataframe(spark, rows_by_table[name], schema)
            for name, schema in WAREHOUSE_TABLES.items()
        }
    )


def line(item_id: int | None, order_id: int | None, price: float | None = 1.0) -> tuple:
    return item_id, order_id, 5, 1, price, price


def test_join_shuffles_lines_and_orders_once_each(spark):
    plan = get_final_plan(
        make_denormalized_order_lines(spark, [line(n, n) for n in range(100)])
    )
    assert "hashpartitioning(item_id" not in plan
    assert plan.count("Exchange hashpartitioning(_order_id_key") == 1
    assert plan.count("Exchange RoundRobinPartitioning") == 2  # customers and products
    assert plan.count("Sort [_order_id_key") == 1  # the order lines are already sorted


@pytest.mark.parametrize("hot_orders", [[], [1], [None], [-9], [1, 2, None]])
def test_deduplicates_lines_regardless_of_key_skew(spark, hot_orders):
    prices = (1.0, None, math.nan, math.inf)
    lines = [
        line(n, order_id, price)
        for n in (0, None)
        for order_id in (1, 2, -9, None)
        for price in prices
    ]
    lines += [line(n, n) for n in range(10, 200)]
    lines += [line(n, order_id) for n in range(200, 300) for order_id in hot_orders]
    expected = [
        (*row, *ORDER_ATTRIBUTES.get(row[1], [None] * 5), "Garden") for row in lines
    ]
    assert_same_rows(
        make_denormalized_order_lines(spark, [*lines, (None,) * 6] * 2),
        [*expected, (None,) * 12],
    )


@pytest.mark.parametrize("other_lines", [0, 100])
def test_normalizes_negative_zero(spark, other_lines):
    lines = [line(1, 1, -0.0), line(1, 1, 0.0), line(2, 1, -0.0)]
    facts = make_denormalized_order_lines(
        spark, lines + [line(n, -n) for n in range(other_lines)]
    ).collect()
    assert [str(fact.unit_price) for fact in facts if fact.order_id == 1] == [
        "0.0",
        "0.0",
    ]


def test_empty_order_items_return_no_rows(spark):
    assert_same_rows(make_denormalized_order_lines(spark, []), [])
