"""Query planning cost per iteration must not grow with the number of preceding iterations."""

from itertools import pairwise

import pytest

from corpus_pipeline import without_repeated_lines
from quayside.llm.union_find import find_roots
from quayside.operators.components import connected_components
from tests.llm.corpora import TextGenerator, documents
from tests.support import assert_same_rows, make_dataframe


@pytest.fixture(autouse=True)
def bounded_estimates(spark, monkeypatch):
    """Fail if a checkpoint's size estimate exceeds that of joining 16 tables of unknown size."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_with_size_check(df):
        bits = (
            df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length()
        )
        assert bits <= 16 * 64
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_size_check)


@pytest.mark.parametrize("components", [find_roots, connected_components])
def test_long_chain_forms_single_component(spark, components):
    edges_df = make_dataframe(
        spark, pairwise(range(100)), {"a": "bigint", "b": "bigint"}
    )
    assert_same_rows(components(edges_df), [(node, 0) for node in range(1, 100)])


def test_long_chain_of_near_duplicate_lines_keeps_only_first(spark):
    words = TextGenerator(3).prose(400).split()
    rows = [(start, " ".join(words[start : start + 100])) for start in range(0, 300, 3)]
    deduplicated_df = without_repeated_lines(spark, documents(spark, rows), "")
    assert_same_rows(deduplicated_df.select("doc_id", "text"), rows[:1])
