import numpy as np
import pytest

from quayside.llm.quality import (
    LabelingRule,
    fit_label_model,
    quality_verdicts,
    with_quality,
    with_text_statistics,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_colliding_columns_preserved,
    add_colliding_columns,
    documents,
    read_stored_rows,
)
from tests.support import make_dataframe


def get_quality_counts(row) -> tuple:
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )


def test_edge_case_statistics_match_brute_force(spark):
    generator = TextGenerator(5)
    eight_words = generator.prose(8)
    seven_words = generator.prose(7)
    texts = [
        *EDGE_CASE_TEXTS,
        eight_words,
        eight_words,
        f"{eight_words} x\n{eight_words}",
        f"{seven_words} x {seven_words} y",
    ]
    texts += [
        "a\n\n \n \na\na \n#*$%&|<>!",
        generator.prose(100_000) + f" {eight_words}" * 2,
    ]
    rows = [*enumerate(texts), (0, None), (None, eight_words)]
    stats_df = with_text_statistics(add_colliding_columns(documents(spark, rows)))
    actual = with_quality(stats_df, fit_label_model(stats_df)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert get_quality_counts(row) == brute_force.compute_text_statistics(row.text)
        assert row.kept == (row.n_words > 100_000) and 0 < row.quality < 1
    assert_colliding_columns_preserved(actual)


def test_label_model_estimates_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.5])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    rules = [LabelingRule(name, f"{name} > 0", f"{name} < 0") for name in "abcde"]
    model = fit_label_model(
        make_dataframe(spark, votes.tolist(), dict.fromkeys("abcde", "bigint")), rules
    )
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.03)

    probability_df = spark.sql("SELECT 1 a, 0 b, 0 c, -1 d, -1 e").select(
        model.probability()
    )
    assert probability_df.first()[0] > 0.9


def test_empty_input_returns_no_rows(spark):
    stats_df = with_text_statistics(documents(spark, []))
    assert with_quality(stats_df, fit_label_model(stats_df)).collect() == []


def test_sample_corpus_predictions_match_held_out_labels(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id, text"):
        assert get_quality_counts(
            rows_by_id[doc_id]
        ) == brute_force.compute_text_statistics(text)
    labels = read_stored_rows(sample_dir, "labels", "doc_id, quality")
    assert (
        np.mean(
            [
                rows_by_id[i].kept == label
                for i, label in labels
                if not rows_by_id[i].base_failed
            ]
        )
        > 0.98
    )
