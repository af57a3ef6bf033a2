"""Deduplicate long byte substrings using suffix arrays.

Equal substrings are adjacent in a suffix array, where all but the earliest are marked (Lee et al.,
"Deduplicating Training Data Makes Language Models Better", 2022). `repeats` partitions candidate
text into blocks that tasks can sort independently without missing any repeats.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, sha2, size

from quayside.llm import windows
from quayside.llm.batches import map_groups
from quayside.llm.corpus import read_table, text_bytes, total_span_length, remove_spans
from quayside.llm.repeats import (
    PASSAGE_KEY,
    MATCH_RESULT_SCHEMA,
    RepeatSearchConfig,
    build_match_results,
    with_repeated_spans,
)
from quayside.llm.suffix_sort import SuffixSorter, mark_group_starts, mark_ties

# On average, one in this many window starts is sampled as a landmark. Does not affect results.
_LANDMARK_SPACING = 16


def with_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 256 * 1024
) -> DataFrame:
    """Add `spans`, the maximal byte ranges covered by substrings of length `min_bytes` that also
    occur earlier, and `kept`, the remaining bytes. Span boundaries may split a UTF-8 character.

    An earlier occurrence is in a document with a smaller `doc_id`, or at a smaller offset in the
    same document (overlaps allowed). Matching uses the original input and never crosses document
    boundaries. A task holds a few times `shard_bytes` of text at once, or one document if larger.

    Null text is treated as empty. Rows with a null id are kept intact and are never used as
    references. Duplicate rows count as one document, and different texts with the same id are
    ordered arbitrarily but deterministically.
    """

    def match_probes(references: DataFrame, probes: DataFrame) -> DataFrame:
        block_ids = explode(sequence(lit(0), col("blocks") - 1))
        blocks = references.withColumn("block", block_ids).drop("blocks")
        blocks = blocks.withColumn("is_probe", lit(False))
        blocks = blocks.unionByName(probes.withColumn("is_probe", lit(True)))
        find_repeats = partial(_find_repeats_in_blocks, min_bytes)
        return map_groups(
            blocks,
            ["shard", "block"],
            find_repeats,
            MATCH_RESULT_SCHEMA,
            order=PASSAGE_KEY,
        )

    anchor_widths = [min_bytes // 3 + 1, 5 * min_bytes // 6 + 1]
    search = RepeatSearchConfig(
        windows.Bytes, min_bytes, True, anchor_widths, shard_bytes
    )
    docs_with_spans = with_repeated_spans(docs, search, match_probes)
    return docs_with_spans.withColumn("kept", remove_spans(text_bytes(), col("spans")))


def repeated_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte and span counts per document, and a SHA-256 of the deduplicated bytes."""
    return with_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
        total_span_length(col("spans")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def first_occurrences(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask over the ascending `starts` marking the first of each `length`-byte substring.

    The first pass builds a sparse suffix array of landmarks: positions sampled by content hash, so
    they recur in every copy. This resolves the interior of long repeats. A second suffix array
    handles the remaining suffixes.
    """
    sorter = SuffixSorter(text)
    source_positions = np.arange(len(text), dtype=np.int32)
    hashes = windows.window_hashes(np.frombuffer(text, np.uint8), length).astype(
        np.uint32
    )[starts]

    def link_duplicates(positions: np.ndarray) -> None:
        """Record in `source_positions` an earlier occurrence for each of `positions`, if any."""
        carryover = positions[:0]
        for bucket in sorter.sorted_buckets(positions):
            # A bucket's last group may continue in the next, so carry over its minimum position.
            order = np.concatenate([carryover, bucket])
            group_starts = np.flatnonzero(sorter.openings(order, length))
            min_positions = np.minimum.reduceat(order, group_starts)
            source_positions[order] = min_positions.repeat(
                np.diff(group_starts, append=len(order))
            )
            carryover = min_positions[-1:]

    landmarks = starts.compress(hashes < 2**32 // _LANDMARK_SPACING)
    link_duplicates(landmarks)
    is_candidate = ~_is_inside_repeat(
        starts, landmarks, source_positions[landmarks], length
    )
    is_candidate &= source_positions[starts] == starts
    link_duplicates(
        _find_duplicate_hash_positions(starts[is_candidate], hashes[is_candidate])
    )
    return is_candidate & (source_positions[starts] == starts)


def _is_inside_repeat(
    starts: np.ndarray, landmarks: np.ndarray, source_positions: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the `starts` between two landmarks whose substrings form a single repeat.

    Their `source_positions` must be as far apart as the landmarks, with no passage boundary
    between them.
    """
    gaps = np.diff(landmarks, append=-1)
    is_contiguous = (
        (source_positions < landmarks)
        & (gaps <= length)
        & (np.diff(source_positions, append=-1) == gaps)
    )
    is_contiguous &= (
        np.diff(np.searchsorted(starts, source_positions), append=-1) == gaps
    )
    counts = np.diff(np.searchsorted(starts, landmarks), prepend=0, append=len(starts))
    return np.append(False, is_contiguous).repeat(counts)


def _find_duplicate_hash_positions(
    positions: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the `positions` with a non-unique hash, in any order. Only these can be repeats."""
    sorted_pairs = np.sort(hashes.astype(np.int64) << 32 | positions)
    return (
        sorted_pairs.compress(mark_ties(mark_group_starts(sorted_pairs >> 32)))
        & 0xFFFFFFFF
    )


def _find_repeats_in_blocks(
    length: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for passages in blocks:
        text = windows.Bytes(passages["content"].to_pylist())
        starts = windows.window_starts(text.bounds, length)
        is_first = first_occurrences(text.joined, starts, length)
        is_probe = np.repeat(passages["is_probe"].to_pylist(), np.diff(text.bounds))[
            starts
        ]
        repeated = starts[~is_first]
        unresolved = starts[is_first & is_probe]
        yield from build_match_results(passages, text, length, repeated, unresolved)
