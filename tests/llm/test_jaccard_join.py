from collections import Counter

import pytest

from quayside.llm import jaccard_join
from quayside.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
    with_near_duplicates,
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
from tests.support import assert_same_rows


def expected_classes(docs: list[tuple]) -> list[tuple]:
    shingle_sets = {
        i: brute_force.get_shingles(brute_force.split_words(t), 5)
        for i, t in docs
        if i is not None
    }
    edges = brute_force.find_similar_pairs(shingle_sets)
    classes = brute_force.find_connected_components(shingle_sets, edges)
    degrees = Counter(sum(edges, ()))
    return [(doc_id, classes.get(doc_id), degrees[doc_id]) for doc_id, _ in docs]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = expected_classes(
        read_stored_rows(sample_dir, "documents", "doc_id, text")
    )
    assert_same_rows(near_duplicate_classes(spark, sample_dir), expected)


def test_skewed_buckets_and_edge_cases_match_brute_force(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_TILE_ROWS", 16)
    generator = TextGenerator(3)
    original = generator.prose(200)
    long_text = generator.prose(30_000)
    chain = [generator.prose(100)]
    for _ in range(12):
        chain.append(generator.edited(chain[-1], 1))
    texts = [
        generator.edited(original, generator.random.randrange(5)) for _ in range(90)
    ]
    texts += (
        [original[:400] + generator.prose(60) for _ in range(30)]
        + chain
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        long_text,
        generator.edited(long_text, 50),
        "two words",
        "two\nwords",
        "words two",
    ]
    generator.random.shuffle(texts)
    rows = [*enumerate(texts, -5)]
    rows += [rows[0], rows[1], (None, original)]

    docs = add_colliding_columns(documents(spark, rows))
    actual = with_near_duplicates(
        docs, SimilarityConfig(recall=0.99999, bucket_limit=4)
    ).collect()

    assert_same_rows(
        [(r.doc_id, r.class_id, r.n_links) for r in actual], expected_classes(rows)
    )
    assert_colliding_columns_preserved(actual)


def test_matches_pairs_at_threshold_but_not_below(spark):
    generator, rows = TextGenerator(4), []
    for pair in range(600):
        words = generator.words(54)
        # Pairs at the threshold share 40 of 50 shingles; pairs below it share 39.
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 44 - pair // 500])),
        ]
    duplicates = (
        with_near_duplicates(documents(spark, rows))
        .filter("doc_id != class_id")
        .collect()
    )
    assert len(duplicates) >= 495 and all(row.doc_id < 1000 for row in duplicates)


def test_keeps_one_row_per_near_duplicate_class(spark):
    rows = [
        (2, "a b"),
        (1, "a  b"),
        (1, "a  b"),
        (3, "c"),
        (3, "d"),
        (4, ""),
        (5, ""),
        (None, "c"),
    ]
    expected = [(1, "a  b"), (3, "c"), (3, "d"), (4, ""), (5, ""), (None, "c")]
    assert_same_rows(drop_near_duplicates(documents(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert with_near_duplicates(documents(spark, [])).collect() == []


def test_higher_recall_requires_more_runs():
    assert (
        SimilarityConfig(recall=0.9).plan()[1]
        < SimilarityConfig(recall=0.9999).plan()[1]
    )
    assert SimilarityConfig(threshold=1).plan() == (64, 1)
    with pytest.raises(ValueError):
        SimilarityConfig(recall=1).plan()
