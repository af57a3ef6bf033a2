"""Tests for the skew-handling operators against plain Spark or brute-force equivalents."""

import re
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    repeat,
    spark_partition_id,
)

from quayside.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from quayside.operators.components import connected_components
from quayside.operators.joins import (
    broadcast_if_small,
    distinct_lookup_join,
    lookup_join,
    stream_lookup_join,
)
from quayside.operators.ordered import (
    max_before,
    min_after,
    sum_after,
    sum_before,
    top_n_per_group,
    with_running_aggregates,
    with_trailing_aggregates,
)
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_dataframe,
    collect_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")

BASKET_ITEM_SCHEMA = {"order_id": "bigint", "product_id": "bigint"}


@pytest.fixture
def series(spark):
    """Return a sparse series with half its rows on one hot key, and some null keys and values."""
    rng = Random(3)
    rows = [
        (
            rng.choice(["hot"] * 4 + ["a", "b", "z", None]),
            position,
            rng.choice([None, *range(99)]),
        )
        for position in rng.sample(range(-2000, 2000), 1500)
    ]
    return make_dataframe(
        spark, rows, {"key": "string", "at": "bigint", "value": "bigint"}
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_running_aggregates_match_window_functions(series, group):
    window = Window.partitionBy(*group).orderBy("at")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = series.select(
        "*",
        coalesce(F.sum("value").over(preceding), lit(0)),
        coalesce(F.sum("value").over(following), lit(0)),
        F.max("value").over(preceding),
        F.min("value").over(following),
    )
    agg_funcs = (sum_before, sum_after, max_before, min_after)
    aggregates = {agg_func.__name__: agg_func("value") for agg_func in agg_funcs}
    assert_same_rows(
        with_running_aggregates(series, group, ["at"], **aggregates),
        collect_rows(expected_df),
    )


def test_running_aggregates_distribute_hot_key_across_partitions(series):
    result_df = with_running_aggregates(
        series, ["key"], ["at"], total=sum_before("value")
    )
    rows = result_df.select(
        "key", "total", spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in rows if row.key == "hot"}) > 1


def test_trailing_aggregates_match_window_functions(series):
    window = Window.partitionBy("key").orderBy("at").rangeBetween(-5, -1)
    assert_same_rows(
        with_trailing_aggregates(
            series, ["key"], "at", 5, recent=collect_list("value")
        ),
        collect_rows(series.withColumn("recent", collect_list("value").over(window))),
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(series):
    plan = get_final_plan(top_n_per_group(series.repartition(4), ["key"], ["at"], 3))
    assert "Partial" in plan[plan.index("Exchange hashpartitioning") :]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_uses_skew_join_between_aggregations_on_join_key(spark, how):
    facts_df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS noise"
    )
    lookup_df = (
        spark.range(60_000)
        .groupBy(col("id").alias("key"))
        .agg(F.max("id").alias("value"))
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, skew_conf):
        joined_df = lookup_join(facts_df, lookup_df, "key", how)
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.max("noise"), F.max("value"))
        )
        assert "skew=true" in get_final_plan(joined_df.distinct())


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_distinct_lookup_join_distributes_hot_key_across_partitions(spark, hot_key):
    facts_df = spark.range(9000).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key", "id"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = distinct_lookup_join(facts_df.union(facts_df), lookup_df, "key")
    assert_same_rows(joined_df, collect_rows(facts_df.join(lookup_df, "key", "left")))
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 1000


@pytest.mark.parametrize("limit, is_broadcast", [(10**6, True), (100, False)])
def test_lookup_table_is_broadcast_only_within_size_limit(series, limit, is_broadcast):
    lookup_df = series.groupBy("key").agg(repeat(F.max("key"), 50).alias("label"))
    expected = collect_rows(series.join(lookup_df, "key", "left"))
    for joined_df in (
        series.join(broadcast_if_small(lookup_df, limit), "key", "left"),
        stream_lookup_join(series, lookup_df, "key", limit),
    ):
        assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == is_broadcast
        assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("length, is_broadcast", [(1, True), (1000, False)])
def test_broadcast_size_estimate_includes_nested_values(spark, length, is_broadcast):
    lookup_df = spark.range(3).selectExpr(
        "id", f"array_repeat(struct(id, 'text'), {length}) AS list"
    )
    joined_df = lookup_join(
        spark.range(9), broadcast_if_small(lookup_df, limit=10_000), "id"
    )
    assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == is_broadcast


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = Random(5).sample(range(1000, 1400), 400)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(300, 700)),
        (1, 2),
        (2, 3),
        (3, 1),
    ]
    roots_df = connected_components(
        make_dataframe(spark, [*edges, (7, 7)], {"a": "bigint", "b": "bigint"})
    )
    components = [chain, [999, *range(300, 700)], [1, 2, 3]]
    assert_same_rows(
        roots_df,
        [(n, min(nodes)) for nodes in components for n in nodes if n != min(nodes)],
    )


def generate_baskets() -> dict[int, list[int]]:
    rng = Random(11)
    sizes = [rng.randint(1, 6) for _ in range(150)]
    return {
        order_id: sorted(rng.sample(range(12), size))
        for order_id, size in enumerate(sizes)
    }


def make_basket_items_df(spark, baskets: dict[int, list[int]]):
    return make_dataframe(
        spark,
        [(o, p) for o, basket in baskets.items() for p in basket],
        BASKET_ITEM_SCHEMA,
    )


@pytest.mark.parametrize(
    "min_baskets, large_basket", [(3, 1000), (3, 4), (1, 4), (5, 20)]
)
def test_pair_counts_are_exact_for_any_large_basket_threshold(
    spark, min_baskets, large_basket
):
    baskets = generate_baskets()
    baskets |= {
        -n: sorted(Random(n).sample(range(60), 25 + 5 * (n // 2))) for n in range(1, 8)
    }
    item_counts = Counter(product for basket in baskets.values() for product in basket)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in combinations(basket, 2)
    )
    assert_same_rows(
        find_frequent_pairs(
            make_basket_items_df(spark, baskets), min_baskets, large_basket
        ),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_baskets
        ],
    )


@pytest.mark.parametrize("large_basket", [1, 4, 1000])
def test_items_are_deduplicated_in_small_and_large_baskets(spark, large_basket):
    baskets = {
        1: [1, 2],
        2: [1, 2, 2, 1],
        3: [1, 2, 3] * 9,
        4: [3, 3, 3, 1],
        5: [4] * 3,
    }
    pairs_df = find_frequent_pairs(
        make_basket_items_df(spark, baskets), 3, large_basket
    )
    assert_same_rows(pairs_df, [(1, 2, 3, 4, 3)])


def test_small_baskets_are_paired_without_self_join(spark):
    plan = get_final_plan(
        find_frequent_pairs(
            make_basket_items_df(spark, generate_baskets()), min_baskets=3
        )
    )
    assert "SortMergeJoin" not in plan and "hashpartitioning(order_id" not in plan


def test_large_basket_partitions_are_not_coalesced(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        plan = get_final_plan(
            find_frequent_pairs(
                make_basket_items_df(spark, generate_baskets()), 3, large_basket=4
            )
        )
    shuffle_readers = re.findall(
        r"(.*)\n.*ShuffleQueryStage.*\n.*hashpartitioning\(order_id", plan
    )
    assert shuffle_readers and not any(
        "coalesced" in reader for reader in shuffle_readers
    )


def test_large_baskets_with_dense_cooccurrence_are_paired_directly(spark, monkeypatch):
    monkeypatch.delattr("quayside.operators.baskets._count_pairs_sparing_huge_baskets")
    baskets = dict(enumerate(map(list, combinations(range(12), 2)))) | {
        -1: [*range(12)]
    }
    pairs_df = find_frequent_pairs(
        make_basket_items_df(spark, baskets), min_baskets=2, large_basket=4
    )
    assert_same_rows(
        pairs_df, [(*pair, 2, 12, 12) for pair in combinations(range(12), 2)]
    )


def test_two_huge_baskets_do_not_cause_pair_explosion(spark):
    products_df = spark.range(
        100_000
    )  # Enumerating all pairs would produce ten billion rows
    huge_baskets_df = products_df.selectExpr(
        "explode(array(-1L, -2L)) AS order_id", "id AS product_id"
    )
    small_baskets_df = products_df.selectExpr(
        "id div 2 AS order_id", "id AS product_id"
    )
    pairs_df = find_frequent_pairs(
        huge_baskets_df.union(small_baskets_df), min_baskets=3
    )
    assert_same_rows(pairs_df, [(a, a + 1, 3, 3, 3) for a in range(0, 100_000, 2)])


def test_frequent_itemsets_match_brute_force_counts(spark):
    baskets = generate_baskets() | {-n: [1, 3, 20, 21, 22, 23] for n in range(1, 5)}
    itemset_counts = Counter(
        itemset
        for basket in baskets.values()
        for size in range(2, len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    assert_same_rows(
        find_frequent_itemsets(make_basket_items_df(spark, baskets), min_baskets=4),
        [(list(itemset), n) for itemset, n in itemset_counts.items() if n >= 4],
    )
