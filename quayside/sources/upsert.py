"""Upsert changed rows into a table by key.

Only affected partitions are rewritten, so the key must determine the partition. Key comparison is
null-safe. The changes are read several times, so cache them if they are expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from quayside.sources.tables import Table

# Each task writes one file per partition it has rows for, which is fine up to this many partitions.
_FEW_PARTITIONS_THRESHOLD = 4


def upsert(
    table: Table, changes_df: DataFrame, key: Sequence[str], keep: Column | None = None
) -> None:
    """Upsert `changes_df`, which must have one row per key, into `table`.

    A change that fails `keep` deletes its key from the table. Rewritten partitions are compacted,
    so a stream can call this after every micro-batch without accumulating small files.
    """
    partitions = _get_affected_partitions(table, changes_df)
    if partitions == []:
        return
    with table.exclusively():
        # Using `changes_df` twice in a plan would run a stateful operator twice, even if cached.
        existing_df = table.read(partitions).withColumn("_is_change", lit(False))
        combined_df = existing_df.unionByName(
            changes_df.select(*table.columns, lit(True).alias("_is_change"))
        )
        merged_df = get_latest_per_key(combined_df, key, ["_is_change"])
        result_df = merged_df if keep is None else merged_df.filter(keep)
        _overwrite_affected_partitions(
            table, partitions, _cluster_for_write(table, partitions, result_df)
        )


def append_missing(table: Table, df: DataFrame, key: Sequence[str]) -> None:
    """Append the rows whose key is not yet in the table."""
    with table.exclusively():
        table.append(anti_join(df, table.read(), key))


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest values in the `version` columns."""
    value_columns = (name for name in df.columns if name not in (*key, *version))
    latest = F.max(struct(*version, *value_columns)).alias("_newest")
    return df.groupBy(*key).agg(latest).select(*key, "_newest.*")


def anti_join(left_df: DataFrame, right_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `left_df` with no null-safe match on `key` in `right_df`."""
    right_keys_df = right_df.selectExpr(
        *(f"`{name}` AS `_other_{name}`" for name in key)
    )
    join_conditions = [expr(f"`{name}` <=> `_other_{name}`") for name in key]
    return left_df.join(right_keys_df, join_conditions, "left_anti")


def _get_affected_partitions(table: Table, changes_df: DataFrame) -> list | None:
    return table.partitions_of(changes_df) if table.partitioning else None


def _cluster_for_write(
    table: Table, partitions: list | None, df: DataFrame
) -> DataFrame:
    needs_rebalance = (
        partitions is not None and len(partitions) > _FEW_PARTITIONS_THRESHOLD
    )
    return (table.clustered(df) if needs_rebalance else df).select(*table.columns)


def _overwrite_affected_partitions(
    table: Table, partitions: list | None, df: DataFrame
) -> None:
    if partitions is None:
        table.replace(df)
    else:
        table.replace_partitions(df, also_empty=partitions)
