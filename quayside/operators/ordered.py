"""Running and trailing aggregates over ordered rows, for groups of any size.

A plain window function sorts each group in a single task, which is a bottleneck on skewed data.
These operators split each group across partitions and produce the same results.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from quayside.operators.reuse import materialize


class RunningAggregate(NamedTuple):
    """An aggregate over a group's preceding or following rows, excluding the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool


def sum_before(value: Column | str) -> RunningAggregate:
    """Define a sum over all preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _add_null_safe, looks_ahead=False)


def sum_after(value: Column | str) -> RunningAggregate:
    """Define a sum over all following rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _add_null_safe, looks_ahead=True)


def max_before(value: Column | str) -> RunningAggregate:
    """Define a maximum over all preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, greatest, looks_ahead=False)


def min_after(value: Column | str) -> RunningAggregate:
    """Define a minimum over all following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within `group`, sorted ascending by the `order` columns.

    The rows are range-partitioned into slices of equal size. Each slice is scanned independently
    and combined with a carry, the aggregate of the group's preceding or following slices. Rows that
    tie on `order` stay in one slice in nondeterministic order, so `order` should uniquely identify
    a row within its group.
    """
    # Range bounds come from a sample; materializing pins them for both uses and for task retries.
    helper_cols = {"_slice": spark_partition_id(), "_all": lit(0)}
    partitioned_df = materialize(
        rows.repartitionByRange(*group, *order).withColumns(helper_cols)
    )
    partitioned_df = partitioned_df.withColumn(
        "_group", struct(*(group or ["_all"]))
    )  # Null-safe join key.

    slice_totals = partitioned_df.groupBy("_group", "_slice").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
    )
    carry_cols = {
        f"_carry_{name}": spec.aggregate(name).over(
            _build_exclusive_window(spec, ["_group"], ["_slice"])
        )
        for name, spec in columns.items()
    }
    # Only groups that cross a slice boundary have a carry, so there are at most two rows per slice.
    carry_df = (
        slice_totals.withColumns(carry_cols)
        .select("_group", "_slice", *carry_cols)
        .filter(" OR ".join(f"{carry_col} IS NOT NULL" for carry_col in carry_cols))
    )

    def combine_with_carry(name: str, spec: RunningAggregate) -> Column:
        local_agg = spec.aggregate(spec.value).over(
            _build_exclusive_window(spec, ["_group", "_slice"], order)
        )
        return spec.combine(local_agg, col(f"_carry_{name}"))

    return partitioned_df.join(
        broadcast(carry_df), ["_group", "_slice"], "left"
    ).select(
        *rows.columns,
        *(combine_with_carry(name, spec).alias(name) for name, spec in columns.items()),
    )


def with_trailing_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    position: str,
    window_size: int,
    **columns: Column,
) -> DataFrame:
    """Add aggregates within `group` over the `window_size` integer positions preceding each row.

    Positions are partitioned into blocks, and the last rows of each block are replicated into the
    next so that every block can be processed independently.
    """
    block_size = 64 * window_size
    source_block = floor(col(position) / block_size)
    last_block = floor((col(position) + window_size) / block_size)
    window = (
        Window.partitionBy(*group, "_block")
        .orderBy(position)
        .rangeBetween(-window_size, -1)
    )
    return (
        rows.withColumn("_block", explode(sequence(source_block, last_block)))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in columns.items()}
        )
        .filter(col("_block") == source_block)
        .drop("_block")
    )


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based row number in `place`.

    Spark applies the limit to each input partition first, so a skewed group is not fully shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def _build_exclusive_window(
    spec: RunningAggregate, partition_cols: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    # Look ahead by reversing the sort, so the frame grows; a shrinking frame takes quadratic time.
    direction = desc if spec.looks_ahead else asc
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _add_null_safe(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))
