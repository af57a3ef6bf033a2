"""Replay dead-letter messages that have recoverable errors."""

import hashlib
import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.messages import (
    JSON_DOCUMENT_SQL,
    VALIDATED_MESSAGES_SQL,
    filter_invalid_messages,
    revalidate_leniently,
)
from quayside.operators.reuse import materialize
from quayside.schemas import DEAD_LETTER_SCHEMA, STREAMED_SALE_SCHEMA, to_ddl
from quayside.sources.datasets import read_dataset
from quayside.sources.scratch import create_scratch_database
from quayside.sources.storage import Storage
from quayside.sources.tables import Table


def replay_dead_letters(
    spark: SparkSession, dead_letter_table: str, table: str
) -> DataFrame:
    """Move sales recovered by `revalidate_leniently` to `table`; keep the rest as dead letters.

    Returns every replayed message with `first_error`, the remaining `error`, `product` and `sales`.
    The input files are first recorded in a manifest stored alongside them. If the replay is
    interrupted between its two writes, a retry processes the same batch without creating
    duplicates, even if the stream has since appended more messages.
    A running stream's dead-letter writes are blocked until the replay finishes.
    """
    dead_letters = Table.existing(spark, dead_letter_table)
    sales_table = Table(spark, table, STREAMED_SALE_SCHEMA)
    with dead_letters.exclusively():
        return _replay(spark, dead_letters, sales_table)


def _replay(spark: SparkSession, dead_letters: Table, sales_table: Table) -> DataFrame:
    storage = Storage(spark)
    manifest_path = f"{dead_letters.location()}/_replay.json"
    current_files = set(map(unquote, dead_letters.read().inputFiles()))
    if not storage.exists(manifest_path):
        storage.publish_text(manifest_path, json.dumps(sorted(current_files)))
    replay_files = set(json.loads(storage.read_text(manifest_path)))

    reader = spark.read.schema(to_ddl(dead_letters.columns))
    replayed_df = materialize(revalidate_leniently(reader.parquet(*replay_files)))
    batch_id = f"replay/{hashlib.sha256(manifest_path.encode()).hexdigest()}"
    sales_table.append_once(replayed_df.filter("error IS NULL"), batch_id)
    invalid_df = replayed_df.filter("error IS NOT NULL").select(*dead_letters.columns)
    dead_letters.replace(
        invalid_df.unionByName(reader.parquet(*(current_files - replay_files)))
    )
    return replayed_df


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dead letters and return the recovered sale or remaining error for each."""
    database = create_scratch_database(spark)
    delivery_schema = {"message_id": "bigint", "delivered_at": "timestamp"}
    dead_letters = Table(
        spark, f"{database}.sales_dead_letter", delivery_schema | DEAD_LETTER_SCHEMA
    )
    dead_letters.append(
        filter_invalid_messages(read_dataset(spark, data_dir, "sales_messages"))
    )
    replayed_df = replay_dead_letters(
        spark, dead_letters.name, f"{database}.streaming_sales"
    )
    return replayed_df.select(
        *delivery_schema, "first_error", "error", "product", "sales"
    )


REPLAY_OUTCOMES_SQL = rf"""
WITH {VALIDATED_MESSAGES_SQL},
letters AS (
    SELECT message_id, delivered_at, error AS first_error,
           regexp_replace(text, '^\x{{FEFF}}', '') AS text
    FROM judged WHERE error IS NOT NULL
),
repaired AS MATERIALIZED (SELECT *, {JSON_DOCUMENT_SQL} AS document FROM letters),
fields AS (
    SELECT *, list_reverse(list_transform(json_keys(document), lambda key: lower(key))) AS keys,
           list_reverse(json_extract_string(document, '$.*')) AS texts,
           list_reverse(json_type(document, '$.*'))[list_position(keys, 'sales')] AS sales_type,
           texts[list_position(keys, 'sales')] AS amount
    FROM repaired
),
verdicts AS (
    SELECT *, CASE
        WHEN text IS NULL THEN 'INVALID_UTF8'
        WHEN document IS NULL THEN 'INVALID_JSON'
        WHEN json_type(document) <> 'OBJECT' THEN 'NOT_AN_OBJECT'
        WHEN NOT list_has_all(keys, ['product', 'sales']) THEN 'Missing required field'
        WHEN sales_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
             AND NOT regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN 'BAD_TYPE' END AS error
    FROM fields
)
SELECT message_id, delivered_at, first_error, error,
       CASE WHEN error IS NULL THEN texts[list_position(keys, 'product')] END AS product,
       CASE WHEN error IS NULL THEN amount::DOUBLE END AS sales
FROM verdicts
"""
