"""Union-find on DataFrames: attach each root to its smallest neighbour, then compress the paths.

Every step is a min aggregation or a join, so no component is ever collected into a single task.
The number of roots with remaining edges at least halves every two iterations, and each round of
pointer jumping halves the path lengths.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from quayside.llm.corpus import broadcast_if_few_rows, settle, materialize_and_count


def find_roots(links: DataFrame) -> DataFrame:
    """Find the connected components of a two-column edge list. Return each non-root `node` with
    its `root`, the smallest id in its component."""
    links, num_edges = materialize_and_count(_canonicalize_edges(links))
    forest = None
    while num_edges:
        parents = _compress_paths(
            links.groupBy("high").agg(F.min("low")).toDF("node", "root"), num_edges
        )
        parent_lookup = broadcast_if_few_rows(parents, num_edges)
        if forest is None:
            forest = parents
        else:
            forest = settle(
                _replace_with_parent(forest, parent_lookup, "root").union(parents)
            )
        links = _replace_with_parent(
            _replace_with_parent(links, parent_lookup, "high"), parent_lookup, "low"
        )
        links, num_edges = materialize_and_count(_canonicalize_edges(links))
    return links.toDF("node", "root") if forest is None else forest


def with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node`, defaulting to the node itself if it is not in `roots`."""
    return _replace_with_parent(df.withColumn("root", col("node")), roots, "root")


def _compress_paths(parents: DataFrame, max_rows: int) -> DataFrame:
    """Point each node at its grandparent until every node points at a root."""
    parents, changed = settle(parents), True
    while changed:
        parent_lookup = broadcast_if_few_rows(parents, max_rows)
        updated = _replace_with_parent(
            parents.withColumn("before", col("root")), parent_lookup, "root"
        )
        updated, changed = materialize_and_count(updated, col("root") != col("before"))
        parents = updated.drop("before")
    return parents


def _replace_with_parent(df: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    parent_lookup = parents.toDF("_from", "_to")
    return (
        df.join(parent_lookup, col(column) == col("_from"), "left")
        .withColumn(column, coalesce("_to", column))
        .drop("_from", "_to")
    )


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    high = greatest(*links.columns)
    low = least(*links.columns)
    return (
        links.select(high.alias("high"), low.alias("low"))
        .filter("high != low")
        .distinct()
    )
