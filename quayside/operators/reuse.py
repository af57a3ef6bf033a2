"""Caching, checkpointing and other helpers that avoid recomputation."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, inline, struct

from quayside.sources.scratch import get_shared_folder

# Spark's default size estimate, in bytes, for a relation of unknown size.
_UNKNOWN_SIZE = 2**63 - 1


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once.

    Catalyst inlines a projected expression into every filter that uses it. It does not do so
    through a generator, so the columns are emitted by a generator that yields exactly one row.
    """
    struct_col = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(struct_col)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so that they survive executor loss.

    Spark estimates a join's size as the product of its input sizes, and a checkpoint inherits the
    estimate. With iterative self-joins, its digit count doubles on each iteration until the planner
    runs out of memory, so an unrealistically large estimate is dropped here.
    """
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    return (
        checkpointed_df
        if estimate_size_bytes(checkpointed_df) <= _UNKNOWN_SIZE
        else _drop_size_estimate(checkpointed_df)
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, in bytes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _drop_size_estimate(df: DataFrame) -> DataFrame:
    spark, jdf = df.sparkSession, df._jdf
    rdd = jdf.queryExecution().toRdd()
    schema = jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, schema, False), spark
    )
