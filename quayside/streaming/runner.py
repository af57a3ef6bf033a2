"""Helpers for starting streaming queries that write micro-batches to tables."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.reuse import cached
from quayside.session import ROCKSDB_STATE_SETTINGS, defaults
from quayside.sources.datasets import stream_dataset
from quayside.sources.scratch import create_scratch_database
from quayside.sources.storage import Storage
from quayside.sources.tables import Table
from quayside.sources.upsert import upsert


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and checkpoint settings for a stream.

    `every` is the trigger interval, such as "1 minute"; if unset, the stream processes all available
    input and stops. `checkpoint` is where progress and state are stored. It defaults to a directory
    next to the target table, so a second stream writing to that table needs its own checkpoint.
    """

    every: str | None = None
    checkpoint: str | None = None

    def checkpoint_for(self, target: Table) -> str:
        """Return the checkpoint location for a stream that writes to `target`."""
        return self.checkpoint or f"{target.home}/_checkpoint"


AVAILABLE_NOW = StreamOptions()


class MicroBatch(NamedTuple):
    """One micro-batch. A replay after a crash has the same rows, number and name."""

    rows: DataFrame
    number: int
    name: str


def start_stream(
    df: DataFrame,
    writer: Callable[[MicroBatch], None],
    target: Table,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that passes each micro-batch of `df` to `writer`, which must be idempotent.

    The query is named after `target`, so a session rejects concurrent streams to the same table.
    State is stored on disk in RocksDB, unless the session configures its own state store.
    """
    checkpoint = options.checkpoint_for(target)

    @cache
    def get_query_id() -> str:
        return json.loads(Storage(target.spark).read_text(f"{checkpoint}/metadata"))[
            "id"
        ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        writer(MicroBatch(batch_df, batch_id, f"{get_query_id()}/{batch_id}"))

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    with defaults(df.sparkSession, ROCKSDB_STATE_SETTINGS):
        return (
            df.writeStream.queryName(target.name)
            .outputMode(output_mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint)
        )


def start_append_stream(
    df: DataFrame, target: Table, options: StreamOptions
) -> StreamingQuery:
    """Append each row that a stream emits to `target` exactly once."""

    def write_batch(batch: MicroBatch) -> None:
        target.append_once(batch.rows, batch.name)

    return start_stream(df, write_batch, target, options)


def make_upsert_writer(
    target: Table, key_columns: Sequence[str], keep: Column | None = None
) -> Callable[[MicroBatch], None]:
    """Return a writer that upserts a streaming aggregation into `target`, one row per key.

    The aggregation emits full totals rather than increments, so replaying a batch is idempotent.
    """

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as updates_df:
            upsert(target, updates_df, key_columns, keep=keep)

    return write_batch


def start_upsert_stream(
    totals: DataFrame,
    target: Table,
    key_columns: Sequence[str],
    options: StreamOptions,
    keep: Column | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into `target` using `make_upsert_writer`."""
    return start_stream(
        totals, make_upsert_writer(target, key_columns, keep), target, options, "update"
    )


def drain_messages(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[[DataFrame, str], StreamingQuery],
) -> DataFrame:
    """Stream all stored deliveries through a job into a new table, and return that table."""
    table = f"{create_scratch_database(spark)}.result"
    start_job(
        stream_dataset(spark, data_dir, "sales_messages"), table
    ).awaitTermination()
    return spark.table(table)
