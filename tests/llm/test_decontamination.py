import pytest

from quayside.llm import windows
from quayside.llm.decontamination import (
    benchmark_contamination,
    decontaminate,
    with_contamination,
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


def make_items_df(spark, rows):
    return documents(spark, rows).toDF("item_id", "text")


@pytest.mark.parametrize("case", ["one shard", "many shards", "colliding hashes"])
def test_edge_cases_match_brute_force(spark, monkeypatch, case):
    if case == "colliding hashes":
        monkeypatch.setattr(windows, "_BASE", 0)
    generator = TextGenerator(12)
    first = generator.words(30)
    second = generator.words(12)
    items = [
        (10, " ".join(first)),
        (9, ", ".join(first[5:16] + second)),
        (9, "Größe 😀"),
        (None, "X!"),
    ]
    items += [(1, None), (2, "..."), (3, "la " * 10), (3, "la " * 10)]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(first[:9]),
        " ".join(first[9:12]),
        "_\n".join(first[3:17]).title(),
    ]
    texts += [
        f"{generator.prose(60_000)} {' '.join(second)} x",
        " ".join(first + second),
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "x y x")]

    options = {"shard_bytes": 100} if case == "many shards" else {}
    docs = add_colliding_columns(documents(spark, rows))
    actual = with_contamination(docs, make_items_df(spark, items), **options).collect()

    counts = [(row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in actual]
    assert_same_rows(counts, brute_force.compute_contamination(rows, items))
    assert_colliding_columns_preserved(actual, replaced=["spans"])


def test_removes_contaminated_spans_or_documents(spark):
    docs = documents(spark, [(1, "é: Two, words! two"), (2, None), (3, "words two")])
    items = make_items_df(spark, [(1, "two words")])
    clean = [(2, None), (3, "words two")]
    assert_same_rows(decontaminate(docs, items, "documents"), clean)
    assert_same_rows(decontaminate(docs, items, "spans"), [(1, "é: ! two"), *clean])


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontaminate(documents(spark, []), make_items_df(spark, [(1, "a")])).collect()
        == []
    )
    assert_same_rows(
        decontaminate(documents(spark, [(1, "a")]), make_items_df(spark, [])),
        [(1, "a")],
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents", "doc_id, text")
    items = read_stored_rows(sample_dir, "benchmark")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force.compute_contamination(
            docs, items
        )
    ]
    assert_same_rows(benchmark_contamination(spark, sample_dir), expected)
