"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm never adds
edges, at least halves a chain's length per iteration, and needs only min aggregations and lookup
joins, so neither a long chain nor a node with millions of neighbours ends up in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if, greatest, least

from quayside.operators.joins import lookup_join
from quayside.operators.reuse import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum id in its component.

    Root nodes are omitted from the result.
    """
    endpoint_cols = edges.columns
    edges = materialize(
        edges.select(
            greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
        )
        .filter("high != low")
        .distinct()
    )
    while True:
        updated_edges = _small_star(_large_star(edges))
        edges, metrics = materialize_with_metrics(
            updated_edges.groupBy("high", "low").agg(bool_or("moved").alias("moved")),
            moved=count_if("moved"),
        )
        if not metrics["moved"]:
            return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if smaller."""
    return lookup_join(edges, _min_neighbours(edges, "low"), "low").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its lower-id neighbours to the minimum of those neighbours."""
    return lookup_join(edges, _min_neighbours(edges, "high"), "high").selectExpr(
        "IF(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least")).toDF(key, "least")
