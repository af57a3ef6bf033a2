"""Detect benchmark contamination in training documents to prevent test set leakage.

The benchmark's word windows (n-grams) are hashed into a broadcast index. Each document is scanned
against the index with a sliding window, and every hash match is verified against the actual words.
"""

from collections.abc import Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    lit,
    sha2,
    struct,
    when,
)

from quayside.llm import windows
from quayside.llm.batches import make_struct_array, iter_text_chunks
from quayside.llm.corpus import (
    SPANS_TYPE,
    read_table,
    settle,
    text_bytes,
    make_temp_column_name,
    with_derived_columns,
    remove_spans,
)

_FINDING_FIELDS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "item_ids": "array<string>",
    "spans": SPANS_TYPE,
}


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    shard_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Add columns describing each document's overlap with `benchmark(item_id, text)`.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is any
    `window_size` consecutive words of an item; a shorter item forms a single window. Adds
    `n_words`, `n_hit` (number of words covered by a matching window), `item_ids` (sorted strings)
    and `spans` (byte ranges of consecutive matched words).

    Each broadcast covers at most `shard_bytes` of items, plus one item. A benchmark within that
    limit needs no shuffle; a larger one requires another pass over the documents per extra shard.

    Null or empty text has no words in either input. A null `item_id` is reported as an empty
    string, and `item_ids` is deduplicated. Rows are checked independently, regardless of `doc_id`.
    """
    shards = _iter_benchmark_shards(benchmark, shard_bytes)
    shard = next(shards)
    temp_col = make_temp_column_name(docs, "earlier")
    prev_findings = None
    for next_shard in shards:
        findings = _scan_shard(docs.sparkSession, shard, window_size, prev_findings)
        docs = settle(docs.withColumn(temp_col, findings))
        shard = next_shard
        prev_findings = col(temp_col)
    findings = _scan_shard(docs.sparkSession, shard, window_size, prev_findings)
    return with_derived_columns(
        docs, findings, lambda row: {key: row[key] for key in _FINDING_FIELDS}
    ).drop(temp_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window_size: int = 10,
) -> DataFrame:
    """Drop the documents flagged by `with_contamination`, or remove only the matched spans."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"Cannot remove {remove!r}; choose 'documents' or 'spans'")
    annotated_df = with_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, window_size
    )
    if remove == "documents":
        return annotated_df.filter("n_hit = 0").select("row.*")
    cleaned_text = remove_spans(col("text").cast("binary"), col("spans")).cast("string")
    text = when(col("n_hit") > 0, cleaned_text).otherwise(col("text"))
    return annotated_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with the count and hash of its matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _iter_benchmark_shards(
    benchmark: DataFrame, target_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Lazily fetch benchmark items in shards. Always yields at least one shard, possibly empty."""
    item_id_col = coalesce(col("item_id").cast("string"), lit(""))
    shard, size = [], 0
    for item_id, text in benchmark.select(item_id_col, text_bytes()).toLocalIterator():
        if size >= target_bytes:
            yield shard
            shard, size = [], 0
        shard.append((item_id, bytes(text)))
        size += len(item_id) + len(text)
    yield shard


def _build_window_index(items: list[tuple[str, bytes]], window_size: int) -> dict:
    """Build a hash-sorted window index with a bitmap prefilter that rejects most non-matches."""
    words = windows.Words(
        [
            _normalize_whitespace(text.translate(windows.WORD_NORMALIZATION_TABLE))
            for _, text in items
        ]
    )
    word_counts = np.diff(words.bounds)
    window_counts = np.where(
        word_counts > 0, np.maximum(word_counts - window_size + 1, 1), 0
    )
    window_starts = windows.concat_ranges(words.bounds[:-1], window_counts)
    widths = np.repeat(np.minimum(word_counts, window_size), window_counts)
    hashes = np.zeros(len(window_starts), np.uint64)
    for width in np.unique(widths).tolist():
        hashes[widths == width] = windows.window_hashes(words.codes, width)[
            window_starts[widths == width]
        ]
    bitmap = np.zeros(1 << max(20, (8 * len(hashes)).bit_length()), bool)
    bitmap[hashes % len(bitmap)] = True
    order = np.argsort(hashes)
    return {
        "widths": np.unique(widths).tolist(),
        "present": bitmap,
        "hashes": hashes[order],
        "places": np.column_stack(
            [
                windows.find_text_indices(words.bounds, window_starts),
                words.starts[window_starts],
                words.ends[window_starts + widths - 1],
            ]
        )[order].astype(np.int32),
        "text": words.joined,
        "item_ids": [item_id for item_id, _ in items],
    }


def _scan_shard(
    spark: SparkSession, items: list, window_size: int, prev_findings: Column | None
) -> Column:
    """Match documents against one shard and merge in `prev_findings` from earlier shards."""
    index = spark.sparkContext.broadcast(_build_window_index(items, window_size))
    return_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _FINDING_FIELDS.items()
    )

    @arrow_udf(returnType=return_schema)
    def scan(
        columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        batches = (
            pa.record_batch([*batch], ["text", "item_ids", "spans"])
            for batch in columns
        )
        return map(partial(_find_hits, index.value), iter_text_chunks(batches, "text"))

    prev_columns = (
        (
            array().cast(_FINDING_FIELDS[name])
            if prev_findings is None
            else prev_findings[name]
        )
        for name in ("item_ids", "spans")
    )
    return scan(text_bytes(), *prev_columns)


def _find_hits(index: dict, rows: pa.RecordBatch) -> pa.Array:
    texts = [
        text.translate(windows.WORD_NORMALIZATION_TABLE)
        for text in rows["text"].to_pylist()
    ]
    words = windows.Words(texts)
    item_ids = [set(prev_ids) for prev_ids in rows["item_ids"].to_pylist()]
    hit_mask = np.zeros(len(words.codes), bool)
    for offset, spans in zip(words.origins, rows["spans"].to_pylist()):
        for span in spans:
            hit_mask[
                slice(
                    *np.searchsorted(
                        words.starts, offset + [span["start"], span["end"]]
                    )
                )
            ] = True
    for text_idx, first_word, width, matched_ids in _iter_verified_hits(index, words):
        hit_mask[first_word : first_word + width] = True
        item_ids[text_idx] |= matched_ids

    run_starts, run_ends = windows.consecutive_runs(
        np.flatnonzero(hit_mask), words.bounds
    )
    offsets = words.origins[windows.find_text_indices(words.bounds, run_starts)]
    spans = make_struct_array(
        start=words.starts[run_starts] - offsets, end=words.ends[run_ends] - offsets
    )
    return make_struct_array(
        n_words=np.diff(words.bounds),
        n_hit=windows.sums_per_text(hit_mask, words.bounds),
        item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        spans=pa.ListArray.from_arrays(
            np.searchsorted(run_starts, words.bounds), spans
        ),
    )


def _iter_verified_hits(
    index: dict, words: windows.Words
) -> Iterator[tuple[int, int, int, set[str]]]:
    """Yield `(text index, first word index, width, item ids)` for each verified window match."""
    item_ids_by_ngram: dict[bytes, set[str]] = {}
    for width in index["widths"]:
        hashes = windows.window_hashes(words.codes, width)
        window_starts = np.flatnonzero(
            index["present"][hashes.view(np.int64) & len(index["present"]) - 1]
        )
        lower_bounds = np.searchsorted(index["hashes"], hashes[window_starts], "left")
        upper_bounds = np.searchsorted(index["hashes"], hashes[window_starts], "right")
        text_indices = windows.find_text_indices(words.bounds, window_starts)
        is_candidate = (lower_bounds < upper_bounds) & (
            window_starts + width <= words.bounds[text_indices + 1]
        )
        for text_idx, first_word, low, high in np.column_stack(
            [text_indices, window_starts, lower_bounds, upper_bounds]
        )[is_candidate].tolist():
            ngram = _normalize_whitespace(
                words.joined[
                    words.starts[first_word] : words.ends[first_word + width - 1]
                ]
            )
            if ngram not in item_ids_by_ngram:
                item_ids_by_ngram[ngram] = {
                    index["item_ids"][item_idx]
                    for item_idx, start, end in index["places"][low:high].tolist()
                    if index["text"][start:end] == ngram
                }
            if item_ids_by_ngram[ngram]:
                yield text_idx, first_word, width, item_ids_by_ngram[ngram]


def _normalize_whitespace(text: bytes) -> bytes:
    return b" ".join(text.split())
