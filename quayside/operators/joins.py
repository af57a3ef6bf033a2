"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    row_number,
    sequence,
    spark_partition_id,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from quayside.operators.reuse import materialize_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16

# A frequent-items sketch of this size finds every key that has 0.05% of the rows or more.
_SKETCHED_KEYS = 10_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: Literal["left", "inner"] = "left",
    rebalance: bool = True,
) -> DataFrame:
    """Join `df` to a lookup table that has at most one row per join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. The lookup side, already
    grouped by the key, is therefore rebalanced, and the join uses temporary copies of the keys.
    Spark still broadcasts the lookup side if it is small at runtime. To filter, use an `inner` join
    against just the key columns, because Catalyst would optimize the copies out of a semi join.

    If the keys cannot be skewed, disable `rebalance` to avoid a shuffle of `lookup_df`.
    """
    key_aliases = {
        name: f"_{name}_key" for name in ([on] if isinstance(on, str) else on)
    }
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    return (
        df.withColumns({alias: col(name) for name, alias in key_aliases.items()})
        .join(
            lookup_df.hint("rebalance") if rebalance else lookup_df,
            [*key_aliases.values()],
            how,
        )
        .drop(*key_aliases.values())
    )


def distinct_lookup_join(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Deduplicate `df` and apply a left `lookup_join`, shuffling the rows once instead of twice.

    Duplicates share a join key, so the join's shuffle and sort also co-locate them. That would send
    a hot key to a single task, so the key column is first scanned for hot keys. Their rows are
    partitioned by all columns instead, and the matching lookup rows, bounded by the sketch size,
    are broadcast. The result does not depend on which keys are classified as hot.
    """
    key, hot_keys = col(on), _find_hot_keys(df, on)
    is_non_null_hot = key.isNotNull() & key.isin(
        [value for value in hot_keys if value is not None]
    )
    is_hot = is_non_null_hot | key.isNull() if None in hot_keys else is_non_null_hot
    unskewed_df = _deduplicate_sorted_by_key(df.filter(~is_hot), on)
    skewed_df = df.filter(is_hot).distinct()
    skewed_lookup_df = broadcast(lookup_df.filter(is_non_null_hot))
    return lookup_join(unskewed_df, lookup_df, on, rebalance=False).unionByName(
        lookup_join(skewed_df, skewed_lookup_df, on, rebalance=False)
    )


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its measured size is at most `limit` bytes.

    Spark assumes that any aggregate of a large table is large, and only corrects that estimate
    after shuffling the other side of the join. Measuring first avoids that shuffle.
    """
    df, size_bytes = _materialize_with_size(df)
    return broadcast(df) if size_bytes <= limit else df


def stream_lookup_join(
    stream_df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    limit: int = BROADCAST_LIMIT_BYTES,
    num_salts: int = 32,
) -> DataFrame:
    """Left-join a stream to a snapshot of a static lookup table with at most one row per key.

    Stateful streams run without AQE, so the join strategy is chosen here: broadcast the lookup
    table if it is at most `limit` bytes, otherwise salt each key with `num_salts` values.
    """
    lookup_df, size_bytes = _materialize_with_size(lookup_df)
    if size_bytes <= limit:
        return stream_df.join(broadcast(lookup_df), on, "left")
    # Salting by input partition rather than by value spreads identical rows as well.
    salted_df = stream_df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [on, "_salt"], "left").drop(
        "_salt"
    )


def _find_hot_keys(df: DataFrame, on: str) -> list:
    """Return keys, including None, estimated to have more rows than an average shuffle partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_k_sql = f"approx_top_k(`{on}`, {_SKETCHED_KEYS}, {_SKETCHED_KEYS})"
    key_counts, total_rows = df.selectExpr(top_k_sql, "count(*)").first()
    return [key for key, count in key_counts if count * num_partitions > total_rows]


def _deduplicate_sorted_by_key(df: DataFrame, on: str) -> DataFrame:
    """Return the distinct rows, partitioned and sorted by `on` for a sort-merge join.

    `row_number` shares the join's sort, whereas `distinct` would need additional hash tables.
    """
    # Adding zero normalizes -0.0 to 0.0, matching `distinct`.
    float_dtypes = {
        name: dtype for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    dedup_window = Window.partitionBy(on, *df.drop(on).columns).orderBy(on)
    return (
        df.withColumns(
            {
                name: col(name) + lit(0).cast(dtype)
                for name, dtype in float_dtypes.items()
            }
        )
        .repartition(on)
        .withColumn("_copy", row_number().over(dedup_window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    row_bytes = sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    )
    df, metrics = materialize_with_metrics(df, size=F.sum(row_bytes))
    return df, metrics["size"] or 0


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    match dtype:
        case StringType() | BinaryType():
            data_bytes = octet_length(value)
        case ArrayType():
            sizes = transform(
                value, lambda item: _estimate_value_bytes(item, dtype.elementType)
            )
            data_bytes = aggregate(
                sizes, lit(0).cast("bigint"), lambda acc, size: acc + size
            )
        case StructType():
            data_bytes = sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            )
        case MapType() | VariantType():
            raise TypeError(f"Cannot measure a column of type {dtype.simpleString()}")
        case _:
            return lit(_BYTES_PER_FIELD)
    return _BYTES_PER_FIELD + coalesce(data_bytes, lit(0))
