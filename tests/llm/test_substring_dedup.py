from random import Random

from quayside.llm.substring_dedup import (
    SuffixAutomaton,
    remove_repeated_passages,
    repeated_word_spans,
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


def get_remaining_words(text: str | None, removed: set[int]) -> list[str]:
    return [
        word
        for index, word in enumerate(brute_force.split_words(text))
        if index not in removed
    ]


def test_matching_statistics_return_longest_matches_within_single_passage():
    rng = Random(13)
    for _ in range(300):
        *passages, query = (
            "".join(rng.choices("aab", k=rng.randrange(25))) for _ in range(4)
        )
        query += "z" + query[::-1]
        expected = [
            max(
                n
                for n in range(end + 1)
                if any(query[end - n : end] in text for text in passages)
            )
            for end in range(1, len(query) + 1)
        ]
        assert [*SuffixAutomaton.of(passages).matching_statistics(query)] == expected


def test_overlapping_texts_and_edge_cases_match_brute_force_with_small_shards(
    spark, like_a_cluster
):
    generator = TextGenerator(14)
    words = generator.words(50)
    long_text = generator.prose(30_000)
    texts = (
        generator.patchwork(40)
        + EDGE_CASE_TEXTS * 2
        + [long_text, generator.edited(long_text, 300)]
    )
    texts += [
        " ".join(words[:49]),
        " ".join(words[1:]),
        " ".join(words * 2),
        "\t".join(words),
    ] * 10
    rows = [*enumerate(texts, -7)]
    rows += [rows[0], rows[30]]
    removed = brute_force.repeated_words(rows, 50) | {None: set(), 1000: set()}
    shared_prefix = generator.prose(60)
    rows += [(None, long_text), (1000, shared_prefix), (1000, shared_prefix + " more")]

    actual = remove_repeated_passages(
        add_colliding_columns(documents(spark, rows)), shard_bytes=500
    ).collect()

    assert_same_rows(
        [
            (row.doc_id, row.text is None, brute_force.split_words(row.text))
            for row in actual
        ],
        [
            (doc_id, text is None, get_remaining_words(text, removed[doc_id]))
            for doc_id, text in rows
        ],
    )
    assert_colliding_columns_preserved(actual, replaced=["spans"])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents", "doc_id, text")
    expected = []
    removed = brute_force.repeated_words(docs, 50)
    for doc_id, text in docs:
        remaining = get_remaining_words(text, removed[doc_id])
        n_removed = len(removed[doc_id])
        expected.append(
            (
                doc_id,
                len(remaining) + n_removed,
                n_removed,
                brute_force.sha256(" ".join(remaining)),
            )
        )
    assert_same_rows(repeated_word_spans(spark, sample_dir), expected)
