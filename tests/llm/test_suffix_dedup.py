from random import Random

import numpy as np
import pytest

from quayside.llm import repeats, windows
from quayside.llm.suffix_dedup import (
    first_occurrences,
    repeated_byte_spans,
    with_repeated_bytes,
)
from quayside.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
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

RANDOM_BYTES = bytes(Random(15).choices(b"\x00ab\xff", k=700))


def get_remaining_bytes(text: str | None, removed: set[int]) -> bytes:
    return bytes(
        byte
        for offset, byte in enumerate((text or "").encode())
        if offset not in removed
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"a",
        b"\x00" * 500,
        b"a" * 999,
        b"ab" * 400 + b"\x00",
        RANDOM_BYTES,
        RANDOM_BYTES * 3 + RANDOM_BYTES[:200],
    ],
    ids=lambda text: f"{len(text)} bytes",
)
def test_bounded_buckets_concatenate_to_suffix_array(text):
    buckets = [*SuffixSorter(text, bucket_size=40).sorted_buckets(np.arange(len(text)))]
    assert all(len(bucket) <= 80 for bucket in buckets)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert [start for bucket in buckets for start in bucket] == expected


@pytest.mark.parametrize("length", [1, 7, 20, 64, 65, 100, 130])
def test_first_occurrences_are_exact_among_overlapping_excerpts(length):
    rng = Random(length)
    source = RANDOM_BYTES + b"a" * 300 + rng.randbytes(500) + b"abc" * 100
    # These passages cover every source byte but omit substrings that cross a passage boundary.
    passages = [
        source[offset : offset + length + 40] for offset in range(0, len(source), 43)
    ]
    for _ in range(60):
        offsets = rng.choices(range(len(source)), k=rng.randrange(4))
        passages.append(
            b"".join(source[offset : offset + rng.randrange(400)] for offset in offsets)
        )
    text, first_offsets = windows.Bytes(passages), {}
    starts = windows.window_starts(text.bounds, length)
    expected = [
        first_offsets.setdefault(text.joined[offset : offset + length], offset)
        == offset
        for offset in starts
    ]
    assert first_occurrences(text.joined, starts, length).tolist() == expected


def test_long_repeat_sorts_only_a_fraction_of_suffixes(monkeypatch):
    original_sorted_buckets = SuffixSorter.sorted_buckets
    suffix_counts = []

    def spy_sorted_buckets(sorter, positions):
        suffix_counts.append(len(positions))
        return original_sorted_buckets(sorter, positions)

    monkeypatch.setattr(SuffixSorter, "sorted_buckets", spy_sorted_buckets)
    text = windows.Bytes([Random(17).randbytes(20_000)] * 3)
    starts = windows.window_starts(text.bounds, 100)
    assert np.array_equal(first_occurrences(text.joined, starts, 100), starts < 20_000)
    assert 0 < sum(suffix_counts) < len(starts) / 5


def test_each_text_is_scanned_for_anchors_once(spark, monkeypatch):
    original_stretches = repeats._stretches
    scan_count = spark.sparkContext.accumulator(0)

    def spy_stretches(search, anchor_width, batches):
        for batch in batches:
            scan_count.add(len(batch))
            yield from original_stretches(search, anchor_width, [batch])

    monkeypatch.setattr(repeats, "_stretches", spy_stretches)
    text = TextGenerator(18).prose(60)
    actual = with_repeated_bytes(documents(spark, [(1, text), (2, text)])).collect()
    assert {row.doc_id: bytes(row.kept) for row in actual} == {1: text.encode(), 2: b""}
    assert scan_count.value == 2


def test_overlapping_texts_and_edge_cases_match_brute_force_with_small_shards(
    spark, like_a_cluster
):
    generator = TextGenerator(16)
    passage = generator.prose(40).encode("ascii", "ignore")[:100].decode()
    long_text = generator.prose(9000)
    texts = (
        generator.patchwork(40)
        + EDGE_CASE_TEXTS * 2
        + [long_text + generator.edited(long_text, 100)]
    )
    texts += [passage[:99], passage[99:], passage[1:], passage * 2, passage] * 10
    texts += [
        "b" * 100,
        "c" * 101,
        "de" * 51,
        *(generator.prose(n_words) * 9 for n_words in range(1, 14)),
    ]
    rows = [*enumerate(texts, -7)]
    rows += [rows[0], rows[30], rows[-1]]
    removed = brute_force.find_repeated_bytes(rows, 100) | {None: set()}
    rows += [(None, passage)]
    shared_prefix = generator.prose(60)

    docs = add_colliding_columns(
        documents(
            spark, [*rows, (1000, shared_prefix + "!"), (1000, shared_prefix + "?")]
        )
    )
    actual = with_repeated_bytes(docs, shard_bytes=500).collect()

    assert_same_rows(
        [
            (r.doc_id, bytes(r.kept), [*map(tuple, r.spans)])
            for r in actual
            if r.doc_id != 1000
        ],
        [
            (
                i,
                get_remaining_bytes(text, removed[i]),
                brute_force.positions_to_spans(removed[i]),
            )
            for i, text in rows
        ],
    )
    assert sorted(len(r.kept) for r in actual if r.doc_id == 1000) == [
        1,
        len(shared_prefix.encode()) + 1,
    ]
    assert_colliding_columns_preserved(actual, replaced=["spans"])


def test_empty_input_returns_no_rows(spark):
    assert with_repeated_bytes(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents", "doc_id, text")
    expected = []
    removed = brute_force.find_repeated_bytes(docs, 100)
    for doc_id, text in docs:
        remaining = get_remaining_bytes(text, removed[doc_id])
        removed_offsets = removed[doc_id]
        counts = (
            len(remaining) + len(removed_offsets),
            len(removed_offsets),
            len(brute_force.positions_to_spans(removed_offsets)),
        )
        expected.append((doc_id, *counts, brute_force.sha256(remaining)))
    assert_same_rows(repeated_byte_spans(spark, sample_dir), expected)
