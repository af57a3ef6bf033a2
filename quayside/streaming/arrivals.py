"""Streaming file ingestion: each new file in a folder is loaded exactly once."""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.reuse import cached
from quayside.operators.sales_lines import (
    get_valid_sales,
    validate_lines,
    get_rejected_lines,
)
from quayside.schemas import (
    CUSTOMERS_SCHEMA,
    REJECTED_LINE_SCHEMA,
    SALES_SCHEMA,
    to_ddl,
)
from quayside.sources.file_streams import build_file_stream_reader
from quayside.sources.hidden_files import stage_while_active, stage_hidden_files
from quayside.sources.storage import Storage
from quayside.sources.tables import Table
from quayside.sources.text_files import add_line_numbers, stream_lines
from quayside.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    StreamOptions,
    start_append_stream,
    start_stream,
)


def start_sales_arrivals(
    spark: SparkSession, folder: str, table: str, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Append the rows of new sales exports, with their file name, to `table`.

    Invalid lines go to `<table>_rejects`.
    """
    sales_table = Table(spark, table, SALES_SCHEMA | {"file_name": "string"})
    rejects_table = Table(spark, f"{table}_rejects", REJECTED_LINE_SCHEMA)

    def write_batch(batch: MicroBatch) -> None:
        with cached(validate_lines(add_line_numbers(batch.rows))) as validated_df:
            sales_table.append_once(get_valid_sales(validated_df), batch.name)
            rejects_table.append_once(get_rejected_lines(validated_df), batch.name)

    def start_query(staging_dir: str) -> StreamingQuery:
        return start_stream(
            stream_lines(spark, folder, staging_dir), write_batch, sales_table, options
        )

    return _start_with_hidden_files(folder, sales_table, options, start_query)


def start_customer_transfer(
    spark: SparkSession, folder: str, table: str, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally append new Parquet customer files to `table`, without transforming them."""
    customers_table = Table(spark, table, CUSTOMERS_SCHEMA)

    def start_query(staging_dir: str) -> StreamingQuery:
        visible_df, hidden_df = (
            build_file_stream_reader(spark)
            .schema(to_ddl(CUSTOMERS_SCHEMA))
            .parquet(path)
            for path in (folder, staging_dir)
        )
        return start_append_stream(
            visible_df.union(hidden_df), customers_table, options
        )

    return _start_with_hidden_files(folder, customers_table, options, start_query)


def _start_with_hidden_files(
    folder: str,
    target: Table,
    options: StreamOptions,
    start_query: Callable[[str], StreamingQuery],
) -> StreamingQuery:
    """Start a stream that also reads the staged copies of the folder's hidden files."""
    staging_dir = f"{options.checkpoint_for(target)}/hidden-files"
    Storage(target.spark).make_folder(staging_dir)
    stage_hidden_files(target.spark, folder, staging_dir)
    query = start_query(staging_dir)
    if options.every:
        stage_while_active(target.spark, folder, staging_dir, query)
    return query
