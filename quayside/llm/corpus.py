"""Helpers to read corpus tables and add results to documents while preserving their columns."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    struct,
    zip_with,
)

from quayside.functions.binding import let
from quayside.llm.memory import release_unused_memory
from quayside.operators.reuse import materialize_with_metrics, with_columns_once
from quayside.session import defaults
from quayside.sources.scratch import get_shared_folder
from quayside.sources.storage import Storage

ColumnsBuilder = Callable[[Column], Mapping[str, Column]]

# Composite document key. `variant` distinguishes different texts that share a `doc_id`.
DOCUMENT_KEY = ["doc_id", "variant"]
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_BROADCAST_BYTES = 16 * 1024 * 1024
_HASH_ENTRY_BYTES = 48
_MIN_ROWS_PER_TASK = 10_000
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return `text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `DOCUMENT_KEY` and `text` (empty if null) from rows with a non-null `doc_id`."""
    return docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"),
        _variant_hash().alias("variant"),
        text_or_empty().alias("text"),
    )


def with_derived_columns(
    rows: DataFrame, value: Column, build_columns: ColumnsBuilder
) -> DataFrame:
    """Add `build_columns(value)`, evaluating the expensive `value` expression once per row."""
    name = make_temp_column_name(rows, "value")
    return (
        with_columns_once(rows, **{name: value})
        .withColumns(build_columns(col(name)))
        .drop(name)
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, build_columns: ColumnsBuilder
) -> DataFrame:
    """Left join `results` and add `build_columns(result)`; `result` is the matching row or null.

    `results` must have at most one row per `DOCUMENT_KEY`.
    """
    variant_col = make_temp_column_name(docs, "variant")
    result_col = make_temp_column_name(docs, "result")
    docs = docs.withColumn(variant_col, _variant_hash())
    result = col(result_col)
    join_cond = (col("doc_id") == result["doc_id"]) & (
        col(variant_col) == result["variant"]
    )
    struct_df = results.select(struct("*").alias(result_col))
    return (
        docs.join(struct_df, join_cond, "left")
        .withColumns(build_columns(result))
        .drop(result_col, variant_col)
    )


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep one row of `docs` per distinct key in `keys`, plus all rows with a null `doc_id`."""
    keyed_df = docs.select(
        "doc_id", _variant_hash().alias("variant"), struct("*").alias("row")
    )
    matched_df = keyed_df.join(keys.hint("shuffle_hash"), DOCUMENT_KEY).dropDuplicates(
        DOCUMENT_KEY
    )
    return matched_df.select("row.*").union(docs.filter("doc_id IS NULL"))


def make_temp_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory and clean up upstream shuffle files."""
    return materialize_and_count(rows)[0]


def materialize_and_count(
    rows: DataFrame, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint like `settle` and also return the row count, or the sum of `weight` if given."""
    spark, count = rows.sparkSession, F.count("*")
    total = count if weight is None else F.sum(weight.cast("bigint"))
    with defaults(spark, _SHUFFLE_CLEANUP_CONF):
        rows, metrics = materialize_with_metrics(rows, count=count, total=total)
    release_unused_memory(spark)
    # Data shrinks quickly in iterative jobs, so coalesce to avoid one task per shuffle partition.
    n_partitions = max(
        spark.sparkContext.defaultParallelism, metrics["count"] // _MIN_ROWS_PER_TASK
    )
    return rows.coalesce(n_partitions), metrics["total"] or 0


def materialize_for_join(
    rows: DataFrame, extra_bytes: Column | None = None
) -> DataFrame:
    """Checkpoint the smaller side of a join. Hint a broadcast join if it is small enough and a
    shuffle hash join otherwise, so the other side is never sorted.

    `extra_bytes` is the per-row size of the variable-length columns.
    """
    row_bytes = lit(_estimate_row_bytes(rows)) + (
        0 if extra_bytes is None else extra_bytes
    )
    rows, total_bytes = materialize_and_count(rows, row_bytes)
    return (
        broadcast(rows)
        if total_bytes <= _get_broadcast_threshold(rows)
        else rows.hint("shuffle_hash")
    )


@contextmanager
def in_columns(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` of ids and hashes as Parquet files in the shared directory, deleted on exit.

    For many narrow rows that are read repeatedly, this is cheaper than a checkpoint, which
    deserializes entire rows. Derived DataFrames must be checkpointed inside the `with` block.
    """
    spark = rows.sparkSession
    storage = Storage(rows.sparkSession)
    staging_dir = storage.new_folder(get_shared_folder(spark), "columns")
    # These files are small relative to their row count, so avoid packing many into one partition.
    read_conf = {
        "spark.sql.files.minPartitionNum": spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
    }
    try:
        with defaults(spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.option("parquet.enable.dictionary", False).parquet(staging_dir)
        release_unused_memory(spark)
        with defaults(spark, read_conf):
            yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        storage.remove_own(staging_dir)


def broadcast_if_few_rows(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if `max_rows` fixed-width rows fit within the broadcast threshold."""
    return (
        broadcast(rows)
        if max_rows * _estimate_row_bytes(rows) <= _get_broadcast_threshold(rows)
        else rows
    )


def repartition_by_keys(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by `keys` with a fixed partition count so AQE cannot coalesce expensive work."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def remove_spans(content: Column, spans: Column) -> Column:
    """Remove byte ranges from `content`. `spans` must be sorted, disjoint and end-exclusive."""

    def extract_gaps(data: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("bigint"))
        ends = array_append(spans["start"], length(data).cast("bigint"))
        return zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )

    return array_join(let(content, extract_gaps), "").cast("binary")


def total_span_length(spans: Column) -> Column:
    """Return the total length of `spans`."""
    zero = lit(0).cast("bigint")
    return aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def _estimate_row_bytes(rows: DataFrame) -> int:
    return 8 * len(rows.columns) + _HASH_ENTRY_BYTES


def _get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the threshold in bytes, or -1 if the session disables automatic broadcast joins."""
    is_disabled = rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return -1 if is_disabled else _BROADCAST_BYTES


def _variant_hash() -> Column:
    return F.hash(text_or_empty())
