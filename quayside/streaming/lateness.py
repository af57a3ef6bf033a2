"""Capture late sales that a watermarked streaming aggregation drops.

Spark drops late rows silently. However, an aggregation in update mode emits every group that a
batch updated, so the input sales are unioned with its output. Any sale whose group was not emitted
arrived too late.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import time_bucket_end
from quayside.operators.joins import broadcast_if_small
from quayside.operators.reuse import cached
from quayside.schemas import LATE_SALE_SCHEMA, Schema
from quayside.sources.tables import Table
from quayside.streaming.runner import MicroBatch, StreamOptions, start_stream


class LatenessPolicy:
    """Allowed lateness relative to the latest publish time, such as "6 hours", or None for no
    limit. Sales that arrive too late are written to `<table>_late` with the schema `columns`.
    """

    def __init__(
        self, allowed_lateness: str | None, columns: Schema = LATE_SALE_SCHEMA
    ):
        self._allowed = allowed_lateness
        self._columns = columns

    def limit(self, sales: DataFrame) -> DataFrame:
        """Apply the watermark to `sales`, if one is configured."""
        return (
            sales.withWatermark("publish_time", self._allowed)
            if self._allowed
            else sales
        )

    def start(
        self,
        sales: DataFrame,
        updates: DataFrame,
        time_keys: tuple[Column, Column],
        writer: Callable[[MicroBatch], None],
        target: Table,
        options: StreamOptions,
    ) -> StreamingQuery:
        """Start a stream that passes each batch of `updates`, aggregated from `sales`, to `writer`.

        `time_keys` are the join keys used to detect late sales: the time of the earliest group that
        a sale belongs to, and the time of an updated group.
        """
        if not self._allowed:
            return start_stream(updates, writer, target, options, "update")
        late_table = Table(target.spark, f"{target.name}_late", self._columns)

        def write_batch(batch: MicroBatch) -> None:
            with cached(batch.rows) as df:
                updates_df = df.filter("_sale IS NULL")
                sales_df = df.filter("_sale IS NOT NULL")
                updated_keys = broadcast_if_small(updates_df.select("_time").distinct())
                late_df = sales_df.join(updated_keys, "_time", "left_anti")
                late_table.append_once(late_df.select("_sale.*"), batch.name)
                writer(batch._replace(rows=updates_df.drop("_time", "_sale")))

        input_df = sales.select(
            time_keys[0].alias("_time"), struct(*self._columns).alias("_sale")
        )
        union_df = updates.withColumn("_time", time_keys[1]).unionByName(
            input_df, allowMissingColumns=True
        )
        return start_stream(union_df, write_batch, target, options, "update")


def window_ends(slide_sec: int, column: str = "window_end") -> tuple[Column, Column]:
    """Return the `time_keys` for an aggregation whose windows end every `slide_sec` seconds."""
    return time_bucket_end("publish_time", slide_sec), col(column)
