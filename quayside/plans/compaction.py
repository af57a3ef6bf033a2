"""Compact the small files produced by streaming appends into fewer, larger files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from quayside.operators.joins import broadcast_if_small
from quayside.operators.ordered import sum_before, with_running_aggregates
from quayside.operators.reuse import materialize_with_metrics
from quayside.sources.tables import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact a table's small files without changing its rows.

    Each partition, or an unpartitioned table, gets one file per `target_bytes`, and at least one.
    Each file is written by its own task, so per-task input does not grow with the table.
    Already compacted partitions are skipped. The rest are written to new folders and swapped in
    one at a time, so an interruption cannot lose or duplicate rows. Other writers are blocked
    until compaction finishes.
    """
    target_table = Table.existing(spark, table)
    # Merging reduces per-file overhead, so a rewritten partition may fit in even fewer files.
    with target_table.exclusively():
        while _compact_partitions(target_table, target_bytes) > 1:
            pass


def get_file_statistics(table: Table) -> DataFrame:
    """Return the number of `files` and total `bytes` per `partition` (a struct of its value)."""
    return (
        _read_with_partition(table)
        .filter("_metadata.row_index = 0")
        .groupBy("partition")
        .agg(count("*").alias("files"), F.sum("_metadata.file_size").alias("bytes"))
    )


def _compact_partitions(table: Table, target_bytes: int) -> int:
    """Rewrite partitions with too many files and return their largest target file count."""
    fragmented_df, metrics = materialize_with_metrics(
        get_file_statistics(table)
        .withColumn("wanted", greatest(floor(col("bytes") / target_bytes), lit(1)))
        .filter("files > wanted")
        .selectExpr("partition", "wanted AS _wanted"),
        total=F.sum("_wanted"),
        most=F.max("_wanted"),
    )
    if not metrics["total"]:
        return 0
    # Assign sequential file IDs, since hash partitioning would give some tasks several files.
    offsets_df = with_running_aggregates(
        fragmented_df, [], ["partition"], _first=sum_before("_wanted")
    )
    # Hash each row's position rather than its values so duplicate rows are also spread evenly.
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    repartitioned_df = (
        _read_with_partition(table)
        .withColumn("_place", position_hash)
        .join(broadcast_if_small(offsets_df), "partition")
        .withColumn("_file", (col("_first") + pmod("_place", "_wanted")).cast("int"))
        .drop("_place", "_first", "_wanted")
        .repartitionById(metrics["total"], "_file")
    )
    if table.partitioning:
        table.replace_partitions(repartitioned_df)
    else:
        table.replace(repartitioned_df)
    return metrics["most"]


def _read_with_partition(table: Table) -> DataFrame:
    value = table.partitioning.value if table.partitioning else lit(0)
    return table.spark.table(table.name).withColumn(
        "partition", struct(value.alias("value"))
    )
