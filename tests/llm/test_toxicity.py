"""Tests for the toxicity classifier. All toxic terms are synthetic."""

import numpy as np
import pytest

from quayside.llm import toxicity
from quayside.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    fit_toxicity,
    score_texts,
    train,
    with_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_colliding_columns_preserved,
    add_colliding_columns,
    documents,
    read_stored_rows,
)
from tests.support import make_dataframe

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "bigint"}


@pytest.fixture(scope="module")
def model():
    generator = TextGenerator(9)
    labels = [0, 0, 0, 1] * 100
    texts = [generator.prose(40) + " Grumblewart!" * label for label in labels]
    return train([text.encode() for text in texts], labels, odds=1 / 3)


def test_detects_unseen_misspellings_of_toxic_term(model):
    generator = TextGenerator(10)
    suffixes = ["grumblewarts", "GRUMBLEWORT", "grumb1ewart", "grumpy", "", "warden"]
    texts = [f"{generator.prose(30)} {suffix}".encode() for suffix in suffixes]
    assert (score_texts(texts, *model.margins()) >= TOXICITY_THRESHOLD).tolist() == [
        True
    ] * 3 + [False] * 3


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    text_with_toxic_suffix = TextGenerator(11).prose(50_000) + " grumblewart" * 2000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, None),
        (None, "x"),
        (1, text_with_toxic_suffix),
    ]
    docs = add_colliding_columns(documents(spark, rows))
    actual = with_toxicity(docs, model).collect()
    assert [row.score for row in actual[:3]] == [0, 0, 0]
    assert [row.score >= TOXICITY_THRESHOLD for row in actual] == [False] * (
        len(rows) - 1
    ) + [True]
    assert_colliding_columns_preserved(actual, replaced=["score"])
    assert drop_toxic(docs, model).collect() == docs.collect()[:-1]


def test_training_sample_is_bounded_and_ignores_invalid_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda *args: args)
    docs = documents(
        spark, [*((n, f"{n:010}") for n in range(40)), (0, f"{0:010}"), (None, "x")]
    )
    labels = [(n, int(n < 3)) for n in range(30)] + [
        (0, 0),
        (None, 1),
        (99, 1),
        (31, None),
        (32, 7),
    ]
    texts, classes, odds = fit_toxicity(
        docs, make_dataframe(spark, labels, LABEL_SCHEMA), 5, 45
    )
    assert (len(set(texts)), classes, odds) == (7, [0] * 4 + [1] * 3, 3.5 / 27.5)


def test_model_fit_without_labels_predicts_non_toxic(spark):
    untrained_model = fit_toxicity(
        documents(spark, []), make_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert score_texts([b"grumblewart"], *untrained_model.margins()) < 1e-9
    assert with_toxicity(documents(spark, []), untrained_model).collect() == []


def test_held_out_sample_meets_recall_and_false_positive_targets(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in toxicity.toxicity_scores(spark, sample_dir).collect()
    }
    labels = read_stored_rows(sample_dir, "labels", "doc_id, toxic")
    labels = [(i, toxic) for i, toxic in labels if rows_by_id[i].held_out]
    assert np.mean([rows_by_id[i].predicted for i, toxic in labels if toxic]) >= 0.8
    assert (
        np.mean([rows_by_id[i].predicted for i, toxic in labels if not toxic]) <= 0.05
    )
