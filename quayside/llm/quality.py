"""Document quality scoring by weak supervision, with rule accuracies estimated from the corpus.

Requiring all rules to pass lets the least accurate rule dominate. Instead, each rule votes good,
votes bad or abstains. Expectation-maximization (Dawid and Skene, 1979) uses their agreement to
estimate each rule's accuracy on good and on bad texts, which turns the votes into a probability.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, expr, lit, when

from quayside.llm import windows
from quayside.llm.batches import make_struct_array, make_text_udf
from quayside.llm.corpus import read_table, settle, text_bytes, with_derived_columns


class LabelingRule(NamedTuple):
    """SQL predicates for voting a row good or bad. The rule abstains if neither matches."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad, or 0 to abstain."""
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


RULES = (
    LabelingRule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    LabelingRule(
        "punctuation",
        "n_punctuation < 0.06 * word_chars",
        "n_punctuation > 0.1 * word_chars",
    ),
    LabelingRule(
        "capitals", "n_capitals < 0.1 * word_chars", "n_capitals > 0.4 * word_chars"
    ),
    LabelingRule(
        "digits", "n_digits < 0.05 * word_chars", "n_digits > 0.3 * word_chars"
    ),
    LabelingRule(
        "word_length",
        "word_chars > 3 * n_words AND word_chars < 8 * n_words",
        "word_chars < 2 * n_words OR word_chars > 10 * n_words",
    ),
    LabelingRule(
        "vocabulary", "n_top_word < 0.15 * n_words", "n_top_word > 2 + 0.25 * n_words"
    ),
    LabelingRule(
        "repeated_words",
        "n_repeat_words < 0.05 * n_words",
        "n_repeat_words > 0.25 * n_words",
    ),
    LabelingRule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    LabelingRule(
        "sentences", "n_closed_lines > 0.7 * n_lines", "n_closed_lines < 0.3 * n_lines"
    ),
)

# Hard filter: reject texts that are too short to score or too repetitive, regardless of votes.
BASE_FAILURE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

_REPEAT_WINDOW = 8
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"…。”')
# Byte values counted by each statistic. Every UTF-8 character has one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes(
        {*range(256)} - {*range(0x80, 0xC0), *string.whitespace.encode()}
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
_LINE_COUNTS = ("n_lines", "n_dup_lines", "n_closed_lines")
_STATISTICS = (
    "n_words",
    "n_repeat_words",
    "n_top_word",
    *_COUNTED_BYTES,
    *_LINE_COUNTS,
)


class LabelModel(NamedTuple):
    """The prior probability of a good text, and each rule's accuracy on good and bad texts."""

    rules: Sequence[LabelingRule]
    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of a good text and the weights of good and bad votes."""
        return (
            np.log(self.good_share / (1 - self.good_share)),
            np.log(self.right_on_good / (1 - self.right_on_bad)),
            np.log((1 - self.right_on_good) / self.right_on_bad),
        )

    def probability(self) -> Column:
        """Return the posterior probability that a row's text is good."""
        prior, good_weights, bad_weights = self.log_odds()
        evidence = (
            lit([float(bad_weight), 0.0, float(good_weight)])[rule.vote() + 1]
            for rule, good_weight, bad_weight in zip(
                self.rules, good_weights, bad_weights
            )
        )
        return 1 / (1 + exp(-sum(evidence, lit(float(prior)))))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the full-text statistics used by the rules. All are 0 for a null or empty text.

    Words are split on ASCII whitespace. `n_top_word` is the count of the most frequent word, and
    `n_repeat_words` counts words covered by a repeated 8-gram. `word_chars`, `n_symbols`,
    `n_punctuation`, `n_capitals` and `n_digits` count characters. Of the `n_lines` non-blank lines,
    `n_dup_lines` duplicate an earlier line and `n_closed_lines` end in terminal punctuation.
    """
    statistics_udf = make_text_udf(
        _compute_text_statistics, ", ".join(f"{name} bigint" for name in _STATISTICS)
    )
    return with_derived_columns(
        docs,
        statistics_udf(text_bytes()),
        lambda row: {name: row[name] for name in _STATISTICS},
    )


def fit_label_model(
    statistics: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> LabelModel:
    """Estimate the rules' accuracies from the votes on all rows, without ground-truth labels.

    The model depends only on the votes, so Spark aggregates the corpus to one count per vote
    pattern: at most 3 ** len(rules) rows, regardless of corpus size. On empty input the model
    keeps its prior that rules are better than chance.
    """
    patterns = (
        statistics.groupBy(array(*(rule.vote() for rule in rules))).count().collect()
    )
    patterns.sort()
    votes = np.array([row[0] for row in patterns]).reshape(-1, len(rules))
    counts = np.array([row[1] for row in patterns], float)
    good_votes, bad_votes = votes > 0, votes < 0

    posterior = 0.9 * 0.5 ** bad_votes.sum(axis=1)
    for _ in range(500):
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        # Smooth with pseudocounts (two correct, one incorrect) to keep estimates away from 0 and 1.
        model = LabelModel(
            rules,
            good_share=(good_counts.sum() + 2) / (counts.sum() + 3),
            right_on_good=(good_counts @ good_votes + 2)
            / (good_counts @ (good_votes | bad_votes) + 3),
            right_on_bad=(bad_counts @ bad_votes + 2)
            / (bad_counts @ (good_votes | bad_votes) + 3),
        )
        prior, good_weights, bad_weights = model.log_odds()
        prev_posterior = posterior
        posterior = 1 / (
            1 + np.exp(-(prior + good_votes @ good_weights + bad_votes @ bad_weights))
        )
        if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-7):
            break
    return model


def with_quality(
    statistics: DataFrame, model: LabelModel, threshold: float = 0.5
) -> DataFrame:
    """Add `quality`, the probability that the text is good, and the `base_failed` and `kept` flags.

    A row is kept if it meets `threshold` and does not match `BASE_FAILURE`, which null and empty
    texts always match. Ids are ignored, and duplicate rows get the same result.
    """
    scored = statistics.withColumns(
        {"quality": model.probability(), "base_failed": expr(BASE_FAILURE)}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the training quality filter, with its statistics."""
    docs = read_table(spark, data_dir, "documents")
    statistics = settle(with_text_statistics(docs).select("doc_id", *_STATISTICS))
    return with_quality(statistics, fit_label_model(statistics)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def _compute_text_statistics(texts: list[bytes]) -> pa.Array:
    words = windows.Words(texts)
    word_counts = np.diff(words.bounds)
    # Salt the hashes with the text index so that words are counted separately for each text.
    word_hashes = windows.mix64(
        words.codes + np.repeat(np.arange(len(texts), dtype=np.uint64), word_counts)
    )

    starts = windows.window_starts(words.bounds, _REPEAT_WINDOW)
    repeat_starts = starts[
        _count_occurrences(windows.window_hashes(word_hashes, _REPEAT_WINDOW)[starts])
        > 1
    ]
    repeat_mask = windows.coverage_mask(
        repeat_starts, repeat_starts + _REPEAT_WINDOW, len(word_hashes)
    )
    top_word_counts = np.maximum.reduceat(
        np.append(_count_occurrences(word_hashes), 0), words.bounds[:-1]
    )

    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    return make_struct_array(
        n_words=word_counts,
        n_repeat_words=windows.sums_per_text(repeat_mask, words.bounds),
        n_top_word=np.where(word_counts > 0, top_word_counts, 0),
        **{
            name: histograms[:, [*byte_values]].sum(axis=1)
            for name, byte_values in _COUNTED_BYTES.items()
        },
        **dict(zip(_LINE_COUNTS, np.array([*map(_count_lines, texts)]).T)),
    )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times it occurs in `values`."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _count_lines(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_terminated = sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines)
    return len(lines), len(lines) - len(set(lines)), n_terminated
