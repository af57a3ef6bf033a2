"""Commands for running message streams and maintaining their tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.errors import JobFailed
from quayside.plans import compaction, dead_letter_replay, window_backfill
from quayside.schemas import DEAD_LETTER_SCHEMA
from quayside.sources.tables import Table
from quayside.sources.topics import subscribe
from quayside.streaming import closing, health, routing, windows
from quayside.streaming.runner import StreamOptions

# Streaming queries that require only a topic, a table and an allowed lateness.
VIEWS = {
    "distinct-messages": routing.start_deduplication,
    "product-windows": windows.start_product_windows,
    "sliding-sales": windows.start_sliding_sales,
    "error-alerts": health.start_error_alerts,
    "silence-gaps": health.start_silence_gaps,
}


def ingest(
    spark: SparkSession,
    topic: str,
    table: str,
    strict: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Append decodable messages to a table and route the rest to TABLE_rejects."""
    return routing.start_ingest(
        subscribe(spark, topic), table, strict, StreamOptions(every)
    )


def validate(
    spark: SparkSession,
    topic: str,
    table: str,
    dead_letter_table: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid messages to a table and route the rest to a dead-letter table with a reason."""
    messages = subscribe(spark, topic)
    options = StreamOptions(every)
    return routing.start_dead_letter_split(messages, table, dead_letter_table, options)


def window_sales(
    spark: SparkSession,
    topic: str,
    table: str,
    lateness: str | None = None,
    strict: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of sales totals per 60-second window, updated as late messages arrive."""
    messages = subscribe(spark, topic)
    options = StreamOptions(every)
    return windows.start_windowed_sales(
        messages, table, lateness, strict, options=options
    )


def close_windows(
    spark: SparkSession,
    topic: str,
    table: str,
    lateness_sec: int = 0,
    every: str | None = None,
) -> StreamingQuery:
    """Append each 60-second window's total once and route late-arriving sales to TABLE_late."""
    messages = subscribe(spark, topic)
    options = StreamOptions(every)
    return closing.start_closing_windows(
        messages, table, f"{table}_late", lateness_sec, options
    )


def backfill_windows(spark: SparkSession, table: str) -> None:
    """Correct the windows that close-windows appended with the sales in TABLE_late."""
    late_table = Table(spark, f"{table}_late", closing.LATE_SALE_SCHEMA)
    window_backfill.merge_late_sales(late_table.read(), table)


def category_sales(
    spark: SparkSession,
    topic: str,
    table: str,
    products_table: str,
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of hourly sales totals per product category."""
    messages = subscribe(spark, topic)
    products = spark.table(products_table)
    return windows.start_category_sales(
        messages, table, products, lateness, StreamOptions(every)
    )


def product_totals(
    spark: SparkSession, topic: str, table: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of each product's running total and latest sale."""
    return windows.start_product_totals(
        subscribe(spark, topic), table, StreamOptions(every)
    )


def keep(
    spark: SparkSession,
    view: str,
    topic: str,
    table: str,
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a materialised view of a topic in a table.

    VIEW is distinct-messages, product-windows, sliding-sales, error-alerts or silence-gaps.
    """
    if view not in VIEWS:
        raise JobFailed(f"There is no view {view}; choose from {', '.join(VIEWS)}")
    messages = subscribe(spark, topic)
    return VIEWS[view](messages, table, lateness=lateness, options=StreamOptions(every))


def replay(spark: SparkSession, dead_letter_table: str, table: str) -> DataFrame:
    """Replay dead-letter messages with recoverable errors into the sales table."""
    dead_letters = Table(spark, dead_letter_table, DEAD_LETTER_SCHEMA)
    replay_results = dead_letter_replay.replay_dead_letters(
        spark, dead_letters.name, table
    )
    return replay_results.groupBy("first_error", "error").count()


COMMANDS = (
    ingest,
    validate,
    window_sales,
    close_windows,
    backfill_windows,
    category_sales,
    product_totals,
    keep,
    replay,
    compaction.compact,
)
