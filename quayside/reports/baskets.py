"""Market basket analysis. A basket is the set of products in one order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, size

from quayside.operators.baskets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    count_rows_per_order,
)
from quayside.operators.reuse import materialize, materialize_with_metrics
from quayside.sources.datasets import read_extract


def compute_pair_lift(items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute lift for product pairs that appear in at least `min_baskets` baskets."""
    contents, sizes, basket_count = _get_basket_contents(items)
    denominator = col("baskets_a").cast("double") * col("baskets_b")
    lift = col("pair_baskets") * float(basket_count) / denominator
    return find_frequent_pairs(contents, min_baskets, lengths=sizes).withColumn(
        "lift", lift
    )


def bundle_candidates(
    items: DataFrame, min_baskets: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Find itemsets in at least `min_baskets` baskets with support >= `1 / support_divisor`."""
    contents, sizes, basket_count = _get_basket_contents(items)
    return find_frequent_itemsets(
        contents, max(min_baskets, -(-basket_count // support_divisor)), sizes
    ).select(
        "product_ids",
        size("product_ids").alias("set_size"),
        "baskets",
        (col("baskets") / basket_count).alias("support"),
    )


def _get_basket_contents(items: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    contents = materialize(items.select("order_id", "product_id").dropna())
    sizes, metrics = materialize_with_metrics(
        count_rows_per_order(contents), baskets=count("*")
    )
    return contents, sizes, metrics["baskets"]


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are frequently bought together, with their lift."""
    return compute_pair_lift(read_extract(spark, data_dir, "order_items"))


_BASKET_CONTENTS_SQL = """
contents AS MATERIALIZED (
    SELECT DISTINCT order_id, product_id FROM landing_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
total AS (SELECT count(DISTINCT order_id) AS n FROM contents)"""

PRODUCT_PAIRS_SQL = f"""
WITH {_BASKET_CONTENTS_SQL},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM contents)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT n FROM total) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets, with no size limit, as candidates for product bundles."""
    return bundle_candidates(read_extract(spark, data_dir, "order_items"))


FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {_BASKET_CONTENTS_SQL},
occurrences AS (
    SELECT order_id, [product_id] AS product_ids FROM contents
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM occurrences JOIN contents USING (order_id)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id)
        >= greatest(5, (SELECT n FROM total) / 1000)
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / (SELECT n FROM total) AS support
FROM occurrences WHERE len(product_ids) > 1 GROUP BY 1
"""
