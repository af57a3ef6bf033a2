"""Partition candidate duplicate passages so they are co-located with the text they may repeat.

A suffix index finds exact repeats, but only within the data that fits in one task, so the corpus
is partitioned by minimizers (Schleimer et al., "Winnowing", 2003). A window's anchor (minimizer)
is the minimum hash of its fixed-width substrings. Equal windows have equal anchors, so:

1. Windows with a unique anchor cannot be repeats. This filters out most text without shuffling it.
2. The first document containing an anchor is its owner. The owner's windows are the reference,
   and windows from later documents are probes, which are matched against that reference.
3. Unmatched probes may still duplicate each other. They go through the same steps with longer
   anchors, and finally with the whole window as the anchor, until all are resolved.

Hashes only select candidates and never establish equality. A heavily duplicated passage becomes
one reference and many probes, which are spread across bounded-size blocks to limit skew.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    length,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quayside.llm import windows
from quayside.llm.batches import iter_text_chunks
from quayside.llm.corpus import (
    DOCUMENT_KEY,
    SPANS_TYPE,
    in_columns,
    select_keyed_texts,
    settle,
    materialize_and_count,
    materialize_for_join,
    join_document_results,
)
from quayside.operators.joins import lookup_join

# A passage is a slice of a document: its `content` begins at byte offset `start`.
PASSAGE_KEY = [*DOCUMENT_KEY, "start"]
_PASSAGE_KEY_SCHEMA = "doc_id bigint, variant int, start bigint"
# Rows with null `content` are spans that repeat earlier text; the rest are unresolved passages.
MATCH_RESULT_SCHEMA = f"{_PASSAGE_KEY_SCHEMA}, end bigint, content binary"

Units = windows.Words | windows.Bytes


class RepeatSearchConfig(NamedTuple):
    """Search settings. A repeat is `width` units that also occur in an earlier document, or at any
    earlier position if `within_documents` is set. The other fields only affect partitioning.
    """

    units: type[Units]
    width: int
    within_documents: bool
    anchor_widths: Sequence[int]
    shard_bytes: int


def with_repeated_spans(
    docs: DataFrame,
    search: RepeatSearchConfig,
    match: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Add `spans`, the sorted, disjoint byte ranges of repeated text in each document.

    `match(references, probes)` compares two sets of passages and returns `MATCH_RESULT_SCHEMA`
    rows. References have `shard` and `blocks` (the shard's block count) columns; probes have
    `shard` and `block`.
    """
    pending = select_keyed_texts(docs).select(
        *DOCUMENT_KEY,
        lit(0).cast("bigint").alias("start"),
        expr("binary(text) AS content"),
    )
    spans = pending.selectExpr(*PASSAGE_KEY, "start AS end").limit(0)
    for anchor_width in chain(search.anchor_widths, repeat(search.width)):
        match_results, unresolved_count = materialize_and_count(
            match(*_route_windows(pending, search, anchor_width)),
            col("content").isNotNull(),
        )
        spans = spans.union(match_results.filter("content IS NULL").drop("content"))
        pending = match_results.filter("content IS NOT NULL").drop("end")
        if not unresolved_count:
            break
    merged = materialize_for_join(_merge_spans(spans), 32 * size("spans"))
    empty_spans = array().cast(SPANS_TYPE)
    return join_document_results(
        docs, merged, lambda result: {"spans": coalesce(result["spans"], empty_spans)}
    )


def build_match_results(
    passages: pa.RecordBatch,
    text: Units,
    width: int,
    repeated: np.ndarray,
    unresolved: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield `MATCH_RESULT_SCHEMA` batches for the repeated and unresolved windows, each given as
    sorted positions in `text`."""
    for positions, with_content in ((repeated, False), (unresolved, True)):
        run_starts, run_ends = windows.consecutive_runs(positions, text.bounds)
        yield _build_span_batch(
            passages, text, run_starts, run_ends + width - 1, with_content
        )


def _route_windows(
    pending: DataFrame, search: RepeatSearchConfig, anchor_width: int
) -> tuple[DataFrame, DataFrame]:
    """Split the candidate windows of `pending` into references and probes, sharded by owner."""
    routes = _find_shared_anchor_spans(pending, search, anchor_width)
    is_reference = col("owner") == col("doc_id")
    content_bytes = length("content")
    passages, reference_bytes = materialize_and_count(
        pending.join(routes.hint("shuffle_hash"), PASSAGE_KEY)
        .dropDuplicates(PASSAGE_KEY)
        .mapInArrow(
            partial(_extract_passages, search), f"{MATCH_RESULT_SCHEMA}, owner bigint"
        )
        .drop("end"),
        when(is_reference, content_bytes),
    )

    num_shards = reference_bytes // search.shard_bytes + 1
    passages = passages.withColumn("shard", pmod(xxhash64("owner"), lit(num_shards)))
    num_blocks = ceil(F.sum(content_bytes) / (4 * search.shard_bytes)).alias("blocks")
    passages = passages.join(
        materialize_for_join(passages.groupBy("shard").agg(num_blocks)), "shard"
    )
    common_columns = [*PASSAGE_KEY, "content", "shard"]
    block = pmod(xxhash64(*PASSAGE_KEY), "blocks").alias("block")
    return (
        passages.filter(is_reference).select(*common_columns, "blocks"),
        passages.filter(~is_reference).select(*common_columns, block),
    )


def _find_shared_anchor_spans(
    pending: DataFrame, search: RepeatSearchConfig, anchor_width: int
) -> DataFrame:
    """Return `routes` per passage: the `extent` and `owner` of window runs with a shared anchor."""
    anchored = pending.mapInArrow(
        partial(_stretches, search, anchor_width),
        f"{_PASSAGE_KEY_SCHEMA}, anchors array<bigint>, extents array<bigint>",
    )
    is_shared = (
        count("*") > 1 if search.within_documents else F.max("doc_id") > F.min("doc_id")
    )
    # The anchors are used twice, and reading them back is cheaper than rehashing all the text.
    with in_columns(anchored) as stored:
        anchor_runs = stored.select("*", posexplode("anchors").alias("at", "anchor"))
        anchor_runs = anchor_runs.selectExpr(
            *PASSAGE_KEY, "anchor", "extents[at] AS extent"
        )
        owners = anchor_runs.groupBy("anchor").agg(
            when(is_shared, F.min("doc_id")).alias("owner")
        )
        owners = owners.filter("owner IS NOT NULL").hint("shuffle_hash")
        return settle(
            lookup_join(anchor_runs, owners, "anchor", "inner")
            .repartition(*PASSAGE_KEY)
            .groupBy(*PASSAGE_KEY)
            .agg(collect_set(struct("extent", "owner")).alias("routes"))
        )


def _stretches(
    search: RepeatSearchConfig, anchor_width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `anchors` and `extents` for each passage's runs of windows with the same anchor.
    An extent packs the indices of a run's first and last window into one 64-bit integer.
    """
    for passages in iter_text_chunks(batches, "content"):
        text = search.units(passages["content"].to_pylist())
        window_stops = np.maximum(text.bounds[1:] - search.width + 1, text.bounds[:-1])
        hashes = windows.window_hashes(text.codes, anchor_width)
        anchors = windows.window_minima(hashes, search.width - anchor_width + 1)
        # A run also ends when the anchor moves to a second occurrence of the same hash, so that
        # self-repeating text counts as shared. Further occurrences do not need separate rows.
        anchor_changed = (anchors[1:] != anchors[:-1]) | (
            anchors == hashes[: len(anchors)]
        )[:-1]
        boundaries = np.sort(
            np.concatenate(
                [np.flatnonzero(anchor_changed) + 1, text.bounds, window_stops]
            )
        )
        rows = windows.find_text_indices(text.bounds[:-1], boundaries[:-1])
        is_valid = boundaries[:-1] < np.minimum(boundaries[1:], window_stops[rows])
        rows = rows[is_valid]
        run_starts = boundaries[:-1][is_valid]
        run_ends = boundaries[1:][is_valid] - 1
        if not len(rows):
            continue
        same_anchor = np.append(
            False, (np.diff(anchors[run_starts]) == 0) & (np.diff(rows) == 0)
        )
        is_run_start = ~(same_anchor & np.roll(same_anchor, 1))
        rows = rows[is_run_start]
        run_starts = run_starts[is_run_start]
        run_ends = run_ends[np.roll(is_run_start, -1)]
        extents = run_starts - text.bounds[rows] << 32 | run_ends - text.bounds[rows]
        offsets = np.searchsorted(rows, np.arange(len(passages) + 1)).astype(np.int32)
        group_by_passage = partial(pa.ListArray.from_arrays, offsets)
        yield (
            passages.select(PASSAGE_KEY)
            .append_column(
                "anchors", group_by_passage(anchors[run_starts].view(np.int64))
            )
            .append_column("extents", group_by_passage(extents))
        )


def _extract_passages(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the text of each run of consecutive windows whose anchors have the same owner."""
    for passages in iter_text_chunks(batches, "content"):
        text = search.units(passages["content"].to_pylist())
        extents, owners = (
            field.to_numpy() for field in passages["routes"].flatten().flatten()
        )
        passage_offsets = np.repeat(
            text.bounds[:-1], passages["routes"].value_lengths().to_numpy()
        )
        run_starts = passage_offsets + (extents >> 32)
        run_ends = passage_offsets + (extents & 0xFFFFFFFF)
        order = np.argsort(run_starts)
        run_starts = run_starts[order]
        run_ends = run_ends[order]
        owners = owners[order]
        is_run_start = np.append(
            True, (run_starts[1:] != run_ends[:-1] + 1) | (np.diff(owners) != 0)
        )
        is_run_start |= run_starts == passage_offsets[order]
        run_ends = run_ends[np.roll(is_run_start, -1)] + search.width - 1
        span_batch = _build_span_batch(
            passages, text, run_starts[is_run_start], run_ends, with_content=True
        )
        yield span_batch.append_column("owner", pa.array(owners[is_run_start]))


def _build_span_batch(
    passages: pa.RecordBatch,
    text: Units,
    first_units: np.ndarray,
    last_units: np.ndarray,
    with_content: bool,
) -> pa.RecordBatch:
    """Build a `MATCH_RESULT_SCHEMA` batch with one row per inclusive range of units in `text`."""
    rows = windows.find_text_indices(text.bounds, first_units)
    starts, ends = text.byte_ranges(first_units, last_units)
    offset_shift = passages["start"].to_numpy()[rows] - text.origins[rows]
    byte_ranges = zip(starts.tolist(), ends.tolist())
    contents = [
        text.joined[start:end] if with_content else None for start, end in byte_ranges
    ]
    return pa.record_batch(
        {name: passages[name].take(rows) for name in DOCUMENT_KEY}
        | {
            "start": starts + offset_shift,
            "end": ends + offset_shift,
            "content": pa.array(contents, pa.binary()),
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans, returning one row per document."""
    span_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > previous_max_end)
        .withColumn("run", count_if("after_gap").over(span_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
