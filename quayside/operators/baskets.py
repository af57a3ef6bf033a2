"""Market basket analysis: exact product co-occurrence counts for baskets of any size.

`order_items` is always a DataFrame of non-null `order_id` and `product_id`, and may contain
duplicate rows.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    sort_array,
    when,
)

from quayside.operators.joins import broadcast_if_small, lookup_join
from quayside.operators.ordered import top_n_per_group
from quayside.operators.reuse import materialize, materialize_with_metrics

LARGE_BASKET_THRESHOLD = 256

_PAIR_COLUMNS = ["product_a", "product_b"]


def count_baskets_per_product(order_items: DataFrame) -> DataFrame:
    """Count the `baskets` containing each `product_id`. Duplicate rows inflate the count."""
    return order_items.groupBy("product_id").agg(count("*").alias("baskets"))


def count_rows_per_order(order_items: DataFrame) -> DataFrame:
    """Return the row count of each `order_id` as `length`, including duplicates."""
    return order_items.groupBy("order_id").agg(count("*").alias("length"))


def find_frequent_pairs(
    order_items: DataFrame,
    min_baskets: int,
    large_basket: int = LARGE_BASKET_THRESHOLD,
    lengths: DataFrame | None = None,
) -> DataFrame:
    """Find pairs `product_a < product_b` that co-occur in at least `min_baskets` baskets.

    The result includes the pair's count in `pair_baskets` and each product's count in `baskets_a`
    and `baskets_b`. Pass a precomputed `count_rows_per_order` as `lengths` to avoid a shuffle.

    Orders of up to `large_basket` rows are collected into one row and paired without a join.
    Longer orders keep one row per product, so no task has to hold an entire order.
    """
    is_frequent = col("baskets") >= min_baskets
    size = col("size")
    cooccurrences = coalesce(
        F.sum(when(size <= large_basket, size * (size - 1))), lit(0)
    )
    lengths = count_rows_per_order(order_items) if lengths is None else lengths
    short_orders, long_orders = _split_by_length(order_items, lengths, large_basket)
    # Duplicates can only inflate these counts, so this prefilter never drops a frequent product.
    candidate_products = (
        count_baskets_per_product(order_items).filter(is_frequent).select("product_id")
    )
    baskets, short_metrics = materialize_with_metrics(
        _collect_baskets(short_orders, candidate_products), meetings=cooccurrences
    )
    long_orders = materialize(long_orders.distinct())

    distinct_items = baskets.selectExpr(
        "order_id", "explode(basket) AS product_id"
    ).unionByName(long_orders)
    products = broadcast_if_small(
        count_baskets_per_product(distinct_items).filter(is_frequent)
    )
    long_orders = lookup_join(
        long_orders, products.select("product_id"), "product_id", "inner"
    )
    sizes, long_metrics = materialize_with_metrics(
        long_orders.groupBy("order_id").agg(count("*").alias("size")),
        largest=coalesce(F.max(size), lit(0)),
        meetings=cooccurrences,
    )
    tile_counts = sizes.filter(size > large_basket).withColumn(
        "tiles", ceil(size / large_basket)
    )
    long_orders = lookup_join(
        long_orders, broadcast_if_small(tile_counts), "order_id"
    ).fillna({"tiles": 1})
    # Deferring a basket costs a few rows for every other pair its products occur in, so it only
    # helps when the basket is several times larger than the number of pairs per product.
    product_count = max(products.count(), 1)
    pairs_per_product = (
        short_metrics["meetings"] + long_metrics["meetings"]
    ) // product_count
    huge_threshold = max(large_basket, 4 * min(product_count, pairs_per_product))
    if long_metrics["largest"] > huge_threshold:
        pairs = _count_pairs_sparing_huge_baskets(
            baskets, long_orders, min_baskets, huge_threshold
        )
    else:
        pairs = _count_pairs(baskets, long_orders)
    pairs = pairs.filter(col("pair_baskets") >= min_baskets)
    pairs = lookup_join(pairs, products.toDF("product_a", "baskets_a"), "product_a")
    return lookup_join(pairs, products.toDF("product_b", "baskets_b"), "product_b")


def find_frequent_itemsets(
    order_items: DataFrame, min_baskets: int, lengths: DataFrame | None = None
) -> DataFrame:
    """Find all itemsets of two or more products that occur in at least `min_baskets` baskets.

    Returns `product_ids` and `baskets`. Itemsets grow by one product per pass (Apriori; Agrawal and
    Srikant, 1994). Members are sorted by ascending support, and each candidate is tested only
    against baskets containing its rarest member. See `find_frequent_pairs` for `lengths`.
    """
    pairs = materialize(
        find_frequent_pairs(order_items, min_baskets, lengths=lengths).selectExpr(
            "IF(baskets_a <= baskets_b, array(product_a, product_b), array(product_b, product_a))"
            " AS members",
            "pair_baskets AS baskets",
        )
    )
    # Keep only products in frequent pairs, capping basket size at len(order_items) / min_baskets.
    paired_products = broadcast_if_small(
        pairs.select(explode("members").alias("product_id")).distinct()
    )
    baskets = materialize(
        lookup_join(order_items, paired_products, "product_id", "inner")
        .groupBy("order_id")
        .agg(collect_set("product_id").alias("basket"))
        .filter("size(basket) > 2")
    ).select("basket", explode("basket").alias("rarest"))

    levels = [pairs]
    while True:
        frequent_itemsets = (
            baskets.filter(F.size("basket") >= len(levels) + 2)
            .join(broadcast_if_small(_generate_candidates(levels[-1], pairs)), "rarest")
            .filter("forall(members, member -> array_contains(basket, member))")
            .groupBy("members")
            .agg(count("*").alias("baskets"))
            .filter(col("baskets") >= min_baskets)
        )
        level, metrics = materialize_with_metrics(frequent_itemsets, sets=count("*"))
        levels.append(level)
        if (
            metrics["sets"] <= len(levels) + 1
        ):  # Too few frequent subsets for a larger itemset.
            itemsets = reduce(DataFrame.unionByName, levels)
            return itemsets.select(
                sort_array("members").alias("product_ids"), "baskets"
            )


def _generate_candidates(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extend each itemset by one product that is frequent with both its prefix and last member."""
    prefix_sql = "slice(members, 1, size(members) - 1)"
    extensions = pairs.selectExpr("members[0] AS last", "members[1] AS newcomer")
    prefix_extensions = itemsets.selectExpr(
        f"{prefix_sql} AS stem", "element_at(members, -1) AS newcomer"
    )
    return (
        itemsets.selectExpr(
            "members", f"{prefix_sql} AS stem", "element_at(members, -1) AS last"
        )
        .join(extensions, "last")
        .join(prefix_extensions, ["stem", "newcomer"], "left_semi")
        .selectExpr(
            "members[0] AS rarest", "concat(members, array(newcomer)) AS members"
        )
    )


def _split_by_length(
    order_items: DataFrame, lengths: DataFrame, max_length: int
) -> tuple[DataFrame, DataFrame]:
    """Split items into those from orders of at most `max_length` rows and those from the rest."""
    long_orders = broadcast_if_small(lengths.filter(col("length") > max_length))
    joined_df = lookup_join(order_items, long_orders, "order_id")
    is_long = col("length").isNotNull()
    return joined_df.filter(~is_long).drop("length"), joined_df.filter(is_long).drop(
        "length"
    )


def _collect_baskets(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Collect each order's distinct items found in `products` into a `basket` with its `size`."""
    filtered_items = lookup_join(
        order_items, broadcast_if_small(products), "product_id", "inner"
    )
    return (
        _repartition_for_pairing(filtered_items, ["order_id"])
        .groupBy("order_id")
        .agg(collect_set("product_id").alias("basket"))
        .withColumn("size", F.size("basket").cast("bigint"))
    )


def _repartition_for_pairing(df: DataFrame, keys: list[str]) -> DataFrame:
    """Use all shuffle partitions, as AQE would coalesce small ones that expand into many pairs."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _count_pairs(baskets: DataFrame, long_orders: DataFrame) -> DataFrame:
    """Count product pairs in the collected `baskets` and the deduplicated rows of `long_orders`.

    Each long order's self-join is split into a `tiles` by `tiles` grid of independent joins.
    """
    hash_tile_sql = "pmod(xxhash64(product_id), tiles)"
    all_tiles_sql = "explode(sequence(0L, tiles - 1))"
    left = long_orders.selectExpr(
        "order_id",
        "product_id AS product_a",
        f"{hash_tile_sql} AS tile_a",
        f"{all_tiles_sql} AS tile_b",
    )
    right = long_orders.selectExpr(
        "order_id",
        "product_id AS product_b",
        f"{all_tiles_sql} AS tile_a",
        f"{hash_tile_sql} AS tile_b",
    )
    join_keys = ["order_id", "tile_a", "tile_b"]
    left = _repartition_for_pairing(left, join_keys)
    right = _repartition_for_pairing(right, join_keys)
    return (
        baskets.selectExpr("explode(basket) AS product_a", "basket")
        .selectExpr("product_a", "explode(basket) AS product_b")
        .unionByName(left.join(right.hint("merge"), join_keys).select(*_PAIR_COLUMNS))
        .filter("product_a < product_b")
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("pair_baskets"))
    )


def _count_pairs_sparing_huge_baskets(
    baskets: DataFrame, long_orders: DataFrame, min_baskets: int, huge_threshold: int
) -> DataFrame:
    """Compute exact counts for pairs that can reach `min_baskets`, without expanding huge baskets.

    For each product, defer its `min_baskets - 1` largest baskets with `size > huge_threshold`. A
    frequent pair is still generated from its smallest shared basket, so it becomes a candidate.
    The deferred baskets are then checked for candidate pairs only.
    """
    item_keys = ["order_id", "product_id"]
    huge_basket_items = materialize(long_orders.filter(col("size") > huge_threshold))
    largest_first = [desc("size"), "order_id"]
    deferred_items = top_n_per_group(
        huge_basket_items, ["product_id"], largest_first, min_baskets - 1
    ).select(item_keys)
    items_to_pair = long_orders.join(deferred_items, item_keys, "left_anti")
    candidates = materialize(_count_pairs(baskets, items_to_pair))

    def select_product_as(items: DataFrame, alias: str) -> DataFrame:
        return items.select(item_keys).toDF("order_id", alias)

    deferred_pairs = (
        candidates.join(select_product_as(deferred_items, "product_a"), "product_a")
        .unionByName(
            candidates.join(select_product_as(deferred_items, "product_b"), "product_b")
        )
        .distinct()
        .join(
            select_product_as(huge_basket_items, "product_a"),
            ["order_id", "product_a"],
            "left_semi",
        )
        .join(
            select_product_as(huge_basket_items, "product_b"),
            ["order_id", "product_b"],
            "left_semi",
        )
        .selectExpr(*_PAIR_COLUMNS, "1L AS pair_baskets")
    )
    total = F.sum("pair_baskets").alias("pair_baskets")
    return candidates.unionByName(deferred_pairs).groupBy(*_PAIR_COLUMNS).agg(total)
