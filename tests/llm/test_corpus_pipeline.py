"""Tests for the corpus pipeline. The corpus, toxic terms and benchmark are all synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from corpus_pipeline import STAGES, run
from quayside.llm.byte_bpe import load_default_codec
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    INTERNAL_COLUMN_NAMES,
    TextGenerator,
    assert_colliding_columns_preserved,
)
from tests.support import make_arrow_table, assert_same_rows, make_dataframe

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

CORPUS_SCHEMA = DOCUMENT_SCHEMA | {"lang": "string", "n_chars": "bigint"}
CORPUS_SCHEMA |= dict.fromkeys(INTERNAL_COLUMN_NAMES, "string")


def write_corpus(
    data_dir, docs: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    rows = [(doc_id, text, None, 0, *INTERNAL_COLUMN_NAMES) for doc_id, text in docs]
    tables = {
        "documents": make_arrow_table(rows, CORPUS_SCHEMA),
        "labels": make_arrow_table(labels, {"doc_id": "bigint", "toxic": "bigint"}),
        "benchmark": make_arrow_table(
            benchmark_items, {"item_id": "bigint", "text": "string"}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    generator = TextGenerator(17)
    boilerplate = generator.prose(20)
    body = generator.prose(30)
    question = generator.prose(15)
    clean = [
        *enumerate(
            [
                *(generator.prose(50) for _ in range(100)),
                boilerplate,
                None,
                "",
                generator.prose(9000),
            ]
        )
    ]
    clean += [(None, generator.prose(50)), (5, generator.prose(50))]
    toxic = [(200 + n, f"{generator.prose(50)} grumblewart") for n in range(30)]
    duplicates = [clean[0], (300, clean[1][1]), (301, clean[2][1].replace(" ", "\n"))]
    partial_overlaps = [
        (302, f"{body}\n{boilerplate}."),
        (303, f"{generator.prose(30)} {question}"),
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in clean[:100] + toxic[:25]]
    data_dir = write_corpus(
        tmp_path, clean + toxic + duplicates + partial_overlaps, labels, [(1, question)]
    )

    text = load_default_codec(spark).decode(col("token_ids")).cast("string")
    actual = run(spark, data_dir).withColumn("text", text).collect()

    expected = [(doc_id, text or "") for doc_id, text in [*clean, (302, body)]]
    assert_same_rows([(row.doc_id, row.text) for row in actual], expected)
    assert all((row.n_chars or 0) == len(row.text) for row in actual)
    assert_colliding_columns_preserved(actual)


def test_stages_accept_empty_input_and_all_but_last_preserve_schema(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], [], [])
    docs = make_dataframe(spark, [], CORPUS_SCHEMA)
    results = [stage(spark, docs, data_dir) for _, stage in STAGES]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
