"""Recommend popular products, boosting those that match each customer's preferences.

Customers are clustered by purchase history, and each product is assigned to the cluster it has the
highest affinity with (the `shelf` column). Each cluster ranks all products, with a boost for its
own. Recommendations come from the ranking of the customer's preferred cluster, which avoids
scoring every customer against every product.
"""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quayside.operators.joins import broadcast_if_small, lookup_join
from quayside.operators.ordered import (
    sum_before,
    top_n_per_group,
    with_running_aggregates,
)
from quayside.operators.reuse import materialize, materialize_with_metrics
from quayside.sources.datasets import read_extracts

TRAINING_CUTOFF_DATE = date(2025, 1, 1)

# Products are hashed into this many dimensions to bound the size of customer vectors and the model.
_DIMENSIONS = 1 << 14


def get_purchases_before(
    tables: Mapping[str, DataFrame], cutoff_date: date
) -> DataFrame:
    """Return the distinct `(customer_id, product_id)` pairs from orders before `cutoff_date`."""
    orders = (
        tables["orders"]
        .filter(col("order_date") < cutoff_date)
        .select("order_id", "customer_id")
    )
    order_items = tables["order_items"].select("order_id", "product_id")
    joined = (
        order_items.dropna().distinct().join(orders.dropna().distinct(), "order_id")
    )
    return joined.select("customer_id", "product_id").distinct()


def recommend(
    purchases: DataFrame, top_n: int = 10, num_clusters: int = 16, boost: int = 8
) -> DataFrame:
    """Recommend to each customer up to `top_n` products that they have not purchased.

    Products are ranked by buyer count, multiplied by `boost` for those in the customer's preferred
    cluster. The defaults were tuned by predicting Q4 2024 from the preceding months.
    """
    purchases = materialize(purchases)
    with_customer_cluster = lookup_join(
        purchases, _cluster_by_preference(purchases, num_clusters), "customer_id"
    )
    products = _find_top_affinity_shelf(
        with_customer_cluster, "product_id", num_clusters
    )
    with_product_cluster = lookup_join(
        purchases, broadcast_if_small(products), "product_id"
    )
    customers = _find_top_affinity_shelf(
        with_product_cluster, "customer_id", num_clusters
    )

    # A customer's top unpurchased products always lie within the first `purchases + top_n` positions.
    positions = sequence(lit(0), col("purchases") + top_n - 1)
    candidates = customers.select(
        "customer_id", "shelf", explode(positions).alias("position")
    )
    ranking = broadcast_if_small(_rank_products(products, num_clusters, boost))
    ranked = lookup_join(candidates, ranking, ["shelf", "position"], "inner")
    unpurchased = ranked.join(purchases, ["customer_id", "product_id"], "left_anti")
    recommendations = top_n_per_group(unpurchased, ["customer_id"], ["position"], top_n)
    return recommendations.select("customer_id", "place", "product_id")


def _cluster_by_preference(purchases: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster customers with k-means and return each `customer_id` with its cluster id as `shelf`."""
    feature_index = pmod(xxhash64("product_id"), lit(_DIMENSIONS))
    customers, metrics = materialize_with_metrics(
        purchases.groupBy("customer_id")
        .agg(collect_set(feature_index).alias("dimensions"))
        .sortWithinPartitions(
            "customer_id"
        ),  # Centroid initialization depends on row order
        customers=count("*"),
    )
    if not metrics["customers"]:
        return customers.select("customer_id", lit(0).alias("shelf"))
    # Initial centroids are deduplicated, so there are never more clusters than distinct vectors.
    # The block solver fails when that leaves fewer than k, so use the row solver.
    kmeans = KMeans(k=num_clusters, initMode="random", maxIter=12, seed=0, solver="row")
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="dimensions", outputCol="counts", numFeatures=_DIMENSIONS
            ),
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
            kmeans.setPredictionCol("shelf"),
        ]
    )
    return pipeline.fit(customers).transform(customers).select("customer_id", "shelf")


def _find_top_affinity_shelf(
    purchases: DataFrame, key: str, num_clusters: int
) -> DataFrame:
    """Return each `key` with its number of `purchases` and its most over-represented cluster as `shelf`.

    Over-representation is measured by the Pearson residual, which avoids a bias from cluster size.
    """
    count_cols = [f"on_{cluster}" for cluster in range(num_clusters)]
    count_exprs = (
        expr(f"count_if(shelf = {cluster}) {name}")
        for cluster, name in enumerate(count_cols)
    )
    counts, totals = materialize_with_metrics(
        purchases.groupBy(key).agg(count("*").alias("purchases"), *count_exprs),
        **{name: expr(f"1 + coalesce(sum({name}), 0)") for name in count_cols},
    )

    def compute_residual(name: str) -> Column:
        expected_share = totals[name] / sum(totals.values())
        return (col(name) - col("purchases") * expected_share) / math.sqrt(
            expected_share
        )

    return counts.withColumn(
        "excess", array(*map(compute_residual, count_cols))
    ).selectExpr(
        key, "purchases", "array_position(excess, array_max(excess)) - 1 AS shelf"
    )


def _rank_products(products: DataFrame, num_clusters: int, boost: int) -> DataFrame:
    """Rank all products for each cluster by boosted purchase count, returning the rank as `position`."""
    scores = (
        products.withColumnRenamed("shelf", "own_shelf")
        .withColumn(
            "shelf", explode(sequence(lit(0).cast("bigint"), lit(num_clusters - 1)))
        )
        .withColumn("cost", expr(f"-purchases * IF(shelf = own_shelf, {boost}, 1)"))
    )
    ranked = with_running_aggregates(
        scores, ["shelf"], ["cost", "product_id"], position=sum_before(lit(1))
    )
    return ranked.select("shelf", "position", "product_id")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten unpurchased products per customer, based on orders before 2025."""
    return recommend(
        get_purchases_before(read_extracts(spark, data_dir), TRAINING_CUTOFF_DATE)
    )
