"""A bag-of-subwords toxicity classifier, based on fastText (Joulin et al., "Bag of Tricks", 2016).

Each text is represented by the mean embedding of its words' character n-grams, and a linear softmax
layer maps that mean to a probability. A misspelt or inflected insult shares most of its n-grams
with the forms seen in training, so it gets a similar score.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, struct, xxhash64

from quayside.llm import windows
from quayside.llm.batches import chunk_by_size, make_text_udf
from quayside.llm.corpus import read_table, settle, text_bytes, with_derived_columns
from quayside.operators.joins import lookup_join

TOXICITY_THRESHOLD = 0.3

_NGRAM_LENGTHS = (3, 4, 5)
_BUCKET_BITS = 20
_EMBEDDING_DIM = 8
# Shorter texts are padded with neutral subwords so that a single subword cannot dominate the mean.
_MIN_SUBWORDS = 1000


class ToxicityModel(NamedTuple):
    """Parameters of the clean/toxic classifier `softmax(mean(embeddings[subwords]) @ weights + bias)`.

    `embeddings` has one row per hash bucket in `vocabulary`. All other buckets embed to zero.
    """

    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def margins(self) -> tuple[np.ndarray, float]:
        """Return the per-bucket log-odds, to be averaged over a text's subwords, and the offset."""
        margins = np.zeros(1 << _BUCKET_BITS, np.float32)
        margins[self.vocabulary] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return margins, float(self.bias[1] - self.bias[0])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2_500,
    bytes_per_class: int = 10_000_000,
) -> ToxicityModel:
    """Learn from the documents that `labels(doc_id, toxic)` marks with 0 or 1.

    The model is fitted to a repeatable random sample, which takes at most `rows_per_class` texts
    and `bytes_per_class` bytes of each class, and is then corrected to the classes' real shares.
    Labels without an id, a verdict or a document are ignored; of conflicting ones, toxic wins.
    Without an example of a toxic text, the model finds nothing toxic.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = settle(
        lookup_join(docs.select("doc_id").distinct(), doc_labels, "doc_id", "inner")
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())

    sample_order = [xxhash64("doc_id"), col("doc_id")]
    clean_labels, toxic_labels = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(*sample_order)
        .limit(rows_per_class)
        for label in (0, 1)
    )
    cumulative_window = Window.partitionBy("toxic").orderBy(*sample_order, "content")
    sample = (
        docs.select("doc_id", text_bytes().alias("content"))
        .join(broadcast(clean_labels.union(toxic_labels)), "doc_id")
        .filter(F.length("content") <= bytes_per_class)
        .distinct()
        .withColumn("taken", F.sum(F.length("content")).over(cumulative_window))
        .filter(col("taken") <= bytes_per_class)
        .select("toxic", "content")
    )
    examples = sorted((label, bytes(content)) for label, content in sample.collect())
    odds = (class_counts.get(1, 0) + 0.5) / (class_counts.get(0, 0) + 0.5)
    return train([text for _, text in examples], [label for label, _ in examples], odds)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic.

    Texts that are null, empty or have no words score 0. Each row is scored independently from its
    text, so no shuffle is needed. The broadcast model has a fixed size of 4 MB.
    """
    margins = docs.sparkSession.sparkContext.broadcast(model.margins())
    score_udf = make_text_udf(
        lambda texts: pa.array(score_texts(texts, *margins.value)), "double"
    )
    return with_derived_columns(
        docs, score_udf(text_bytes()), lambda score: {"score": score}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged."""
    scored = with_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")


def held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def fit_corpus_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a model on the corpus's labels, excluding the held-out set."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels.filter(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    return with_toxicity(docs, fit_corpus_model(spark, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def score_texts(
    texts: Sequence[bytes], margins: np.ndarray, offset: float
) -> np.ndarray:
    """Compute each text's toxicity probability from the output of `ToxicityModel.margins`."""
    margin_sums = np.zeros(len(texts))
    subword_counts = np.zeros(len(texts))
    for buckets, valid, starts in _hash_subwords(texts):
        margin_sums += np.add.reduceat(
            margins[buckets] * valid, starts, dtype=np.float64
        )
        subword_counts += np.add.reduceat(valid, starts, dtype=np.int64)
    log_odds = margin_sums / np.maximum(subword_counts, _MIN_SUBWORDS) + offset
    return np.where(subword_counts > 0, np.exp(-np.logaddexp(0, -log_odds)), 0.0)


def train(
    texts: Sequence[bytes],
    labels: Sequence[int],
    odds: float,
    max_vocab_size: int = 1024,
    num_steps: int = 250,
    learning_rate: float = 1.0,
    label_smoothing: float = 0.003,
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer with Adam, given the prior `odds` of toxicity.

    Only a few of the thousands of subwords indicate toxicity, and most are rare enough to cause
    overfitting. Only the most informative subwords therefore get a non-zero embedding, and the
    vocabulary grows with the number of toxic examples. Each subword's learning rate increases with
    its feature score. `label_smoothing` keeps a fragment of an insult from scoring as high as the
    full word.
    """
    toxic = np.asarray(labels, bool)
    weights = np.random.default_rng(0).standard_normal((_EMBEDDING_DIM, 2), np.float32)
    if toxic.all() or not toxic.any():
        single_class_bias = np.array([0, 30.0 if toxic.any() else -30.0])
        return ToxicityModel(
            np.zeros(0, int), np.zeros((0, _EMBEDDING_DIM)), weights, single_class_bias
        )

    vocabulary, feature_scores = _select_top_features(
        texts, toxic, min(256 + toxic.sum(), max_vocab_size)
    )
    term_freqs = _compute_term_frequencies(texts, vocabulary)
    targets = np.abs(np.eye(2, dtype=np.float32) - label_smoothing)[toxic.astype(int)]
    embeddings = np.zeros((len(vocabulary), _EMBEDDING_DIM), np.float32)
    bias = np.zeros(2, np.float32)
    embedding_rates = learning_rate * np.sqrt(
        feature_scores[:, None] / feature_scores.max(initial=1)
    )
    optimisers = (
        _Adam(embeddings, embedding_rates),
        _Adam(weights, learning_rate),
        _Adam(bias, learning_rate),
    )
    for _ in range(num_steps):
        hidden = term_freqs @ embeddings
        logits = hidden @ weights + bias
        errors = (
            np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
            - targets
        )
        gradients = (
            term_freqs.T @ (errors @ weights.T),
            hidden.T @ errors,
            errors.sum(axis=0),
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient)

    bias[1] += np.log(odds * (~toxic).sum() / toxic.sum())
    return ToxicityModel(vocabulary, embeddings, weights, bias)


class _Adam:
    """Adam optimiser that updates one parameter array in place (Kingma and Ba, 2014)."""

    def __init__(self, params: np.ndarray, learning_rate: float | np.ndarray):
        self._values, self._pace = params, learning_rate
        self._mean = self._square = self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        scale = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-12
        self._values -= self._pace * self._mean / (1 - 0.9**self._steps) / scale


def _select_top_features(
    texts: Sequence[bytes], toxic: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` most discriminative buckets and their log-likelihood ratios.

    Term counts are log-scaled within each text to limit the influence of a single outlier text.
    """
    class_freqs = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
    for rows, buckets, counts in _iter_bucket_counts(texts):
        log_counts = np.log2(1 + counts, dtype=np.float32)
        np.add.at(
            class_freqs.ravel(),
            toxic[rows] * class_freqs.shape[1] + buckets,
            log_counts,
        )
    buckets = np.flatnonzero(class_freqs.any(axis=0))
    observed = class_freqs[:, buckets].astype(float) + 1e-9
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    feature_scores = (observed * np.log(observed / expected)).sum(axis=0).clip(0)
    top_indices = np.argsort(-feature_scores, kind="stable")[:count]
    return buckets[top_indices], feature_scores[top_indices]


def _compute_term_frequencies(
    texts: Sequence[bytes], vocabulary: np.ndarray
) -> np.ndarray:
    """Build the document-term matrix for `vocabulary`, divided by each text's padded subword count."""
    bucket_to_column = np.full(1 << _BUCKET_BITS, -1, np.int32)
    bucket_to_column[vocabulary] = np.arange(len(vocabulary))
    term_freqs = np.zeros((len(texts), len(vocabulary)), np.float32)
    totals = np.zeros(len(texts))
    for rows, buckets, counts in _iter_bucket_counts(texts):
        in_vocab = bucket_to_column[buckets] >= 0
        term_freqs[rows[in_vocab], bucket_to_column[buckets[in_vocab]]] = counts[
            in_vocab
        ]
        totals += np.bincount(rows, counts, len(texts))
    term_freqs /= np.maximum(totals, _MIN_SUBWORDS)[:, None]
    return term_freqs


def _iter_bucket_counts(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield `(text indices, buckets, counts)` per chunk, with one entry per text-bucket pair."""
    for chunk in chunk_by_size(np.array([len(text) for text in texts])):
        packed_keys = []
        for buckets, valid, starts in _hash_subwords(texts[chunk]):
            rows = np.repeat(
                np.arange(chunk.start, chunk.stop), np.diff(starts, append=len(valid))
            )
            packed_keys.append((rows << _BUCKET_BITS | buckets)[valid])
        packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        yield packed_keys >> _BUCKET_BITS, packed_keys & (1 << _BUCKET_BITS) - 1, counts


def _hash_subwords(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash bucket at every character, a mask of valid subword
    starts, and the start offsets of the texts. Leading and trailing spaces mark word boundaries.
    """
    normalized = [
        text.translate(windows.WORD_NORMALIZATION_TABLE).decode(errors="replace")
        for text in texts
    ]
    normalized = [" " + text.lower() for text in normalized]
    *starts, total = windows.lengths_to_offsets([len(text) for text in normalized])
    padded = "".join(normalized) + " " * max(_NGRAM_LENGTHS)
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    in_word = code_points != ord(" ")
    hashes = np.zeros(total, np.uint32)
    valid = np.ones(total, bool)
    for length in range(1, max(_NGRAM_LENGTHS) + 1):
        hashes = (hashes + code_points[length - 1 :][:total]) * 0x9E3779B1
        if length > 2:
            valid = valid & in_word[length - 2 :][:total]
        if length in _NGRAM_LENGTHS:
            yield (hashes >> 32 - _BUCKET_BITS).astype(np.intp), valid, np.array(
                starts, np.intp
            )
