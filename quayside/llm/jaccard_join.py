"""Near-duplicate document detection using the chosen-path similarity join of Christiani, Pagh and
Sivertsen ("Scalable and Robust Set Similarity Join", 2018).

Each document is treated as a set of word n-grams and sketched as a fixed number of MinHash tokens.
A run recursively partitions the documents on tokens sampled independently for each bucket, until a
bucket is small enough to compare by brute force. Similar documents share a bucket in a run with a
known probability, so runs are repeated until the target recall is reached.

The brute-force token comparison uses a relaxed threshold and yields candidate groups. Exact
similarity is then computed on the n-grams within each group. Both comparisons work in tiles of
bounded size and emit one row per document per tile instead of one per pair.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from quayside.llm import windows
from quayside.llm.batches import map_groups, make_struct_array, make_text_udf
from quayside.llm.corpus import (
    DOCUMENT_KEY,
    broadcast_if_few_rows,
    filter_documents_by_key,
    select_keyed_texts,
    read_table,
    settle,
    materialize_and_count,
    materialize_for_join,
    text_bytes,
    join_document_results,
)
from quayside.llm.union_find import find_roots, with_root
from quayside.operators.joins import lookup_join

_TOKENS = 64
_MAX_DEPTH = 4
_TILE_SHINGLES = 512 * 1024
_TILE_ROWS = 1024
_TOLERANCE = 1e-9


class SimilarityConfig(NamedTuple):
    """Documents match if their sets of `shingle_words`-grams have a Jaccard similarity of at least
    `threshold`. A pair at the threshold is found with probability `recall`, and more similar pairs
    with higher probability. Buckets of up to `bucket_limit` documents are not split further.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.998
    bucket_limit: int = 250

    def plan(self) -> tuple[int, int]:
        """Return the minimum matching tokens for a candidate pair, and the number of runs."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        match_counts = np.arange(_TOKENS + 1)
        pmf = self.threshold**match_counts * (1.0 - self.threshold) ** (
            _TOKENS - match_counts
        )
        pmf *= [float(math.comb(_TOKENS, count)) for count in match_counts]
        min_matches = int(np.searchsorted(np.cumsum(pmf), (1 - self.recall) / 4))

        base_splits, extra_split_prob = divmod(1 / self.threshold, 1)
        collision_prob = np.ones(len(match_counts))
        for _ in range(_MAX_DEPTH):
            child_prob = collision_prob * match_counts / _TOKENS
            collision_prob = 1 - (1 - child_prob) ** base_splits * (
                1 - extra_split_prob * child_prob
            )
        if pmf[1:].sum() <= self.recall:
            raise ValueError("This recall cannot be reached at so low a threshold")
        runs = 1
        while (pmf * (1 - (1 - collision_prob) ** runs))[
            min_matches:
        ].sum() < self.recall:
            runs += 1
        return min_matches, runs


def with_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id`, the minimum `doc_id` in a document's connected component, and `n_links`, the
    number of other documents it matches. False positives arise only from 64-bit hash collisions.

    Words are split on ASCII whitespace and are not normalized; a text shorter than an n-gram counts
    as one n-gram. Exact duplicates are collapsed first, so they add no comparison cost. Null, empty
    and blank texts have no matches. Rows with a null id are skipped and get a null `class_id`.
    Duplicate rows count as one document, and different texts sharing an id are separate documents.
    """
    min_matches, runs = similarity.plan()
    sketch_udf = make_text_udf(
        partial(_compute_sketches, similarity.shingle_words),
        "digest binary, size bigint, tokens binary",
    )
    sketches = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, inline(array(sketch_udf(text_bytes())))
    )
    sketches = settle(sketches).filter("size > 0")
    sets = settle(
        sketches.distinct()
        .groupBy("digest", "size", "tokens")
        .agg(F.min(struct(*DOCUMENT_KEY)).alias("first"), F.count("*").alias("copies"))
        .selectExpr(
            "monotonically_increasing_id() AS node", "first.*", "* EXCEPT (first)"
        )
    )

    buckets = _chosen_path_buckets(sets.select("node", "tokens"), similarity, runs)
    candidates = _compare_in_tiles(buckets, partial(_compare_sketches, min_matches))
    groups = _with_texts(
        _get_component_members(find_roots(candidates.select("node", "least"))),
        sets,
        docs,
    )
    links = settle(_compare_in_tiles(groups, partial(_compare_shingles, similarity)))

    roots = materialize_for_join(find_roots(links.select("node", "least")))
    sets_with_root = with_root(sets.select("node", "digest", "doc_id", "copies"), roots)
    classes = sets_with_root.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    set_results = (
        lookup_join(sets_with_root, classes, "root")
        .join(
            links.groupBy("node").agg(F.sum("linked").alias("linked")), "node", "left"
        )
        .selectExpr("digest", "class_id", "copies - 1 + coalesce(linked, 0) AS n_links")
        .filter("n_links > 0")
    )
    doc_digests = sketches.select(*DOCUMENT_KEY, "digest").distinct()
    return join_document_results(
        docs,
        materialize_for_join(
            lookup_join(doc_digests, set_results, "digest", "inner").drop("digest")
        ),
        lambda result: {
            "class_id": coalesce(result["class_id"], "doc_id"),
            "n_links": coalesce(result["n_links"], lit(0)),
        },
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each class, plus all rows with a null id."""
    classified = with_near_duplicates(docs.select("doc_id", "text"), similarity)
    canonical_keys = (
        select_keyed_texts(classified.filter("doc_id = class_id"))
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return filter_documents_by_key(docs, canonical_keys)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and the number of documents it matches."""
    docs = read_table(spark, data_dir, "documents")
    return with_near_duplicates(docs).select("doc_id", "class_id", "n_links")


def _chosen_path_buckets(
    sets: DataFrame, similarity: SimilarityConfig, runs: int
) -> DataFrame:
    """Return the members of each run's leaf buckets, as input for `_compare_in_tiles`."""
    base_splits, extra_split_prob = divmod(1 / similarity.threshold, 1)
    # Split each bucket on 1 / threshold tokens on average, sampled by hashing the bucket id.
    uniform_sample = pmod(xxhash64("group"), lit(1 << 20)) / (1 << 20)
    n_splits = int(base_splits) + (uniform_sample < extra_split_prob).cast("int")
    token = substring("tokens", 4 * pmod(F.hash("group", "split"), lit(_TOKENS)) + 1, 4)

    pending = sets.withColumn("group", explode(lit([*range(runs)])))
    leaf_buckets = []
    for depth in range(1, _MAX_DEPTH + 1):
        members = pending.withColumn(
            "split", explode(sequence(lit(1), n_splits))
        ).select(xxhash64("group", "split", token).alias("group"), "node", "tokens")
        bucket_sizes = materialize_for_join(
            members.groupBy("group").count().filter("count > 1")
        )
        needs_split = (col("count") > similarity.bucket_limit) & lit(depth < _MAX_DEPTH)
        members, n_pending = materialize_and_count(
            members.drop("tokens").join(bucket_sizes, "group"), needs_split
        )
        leaf_buckets.append(members.filter(~needs_split))
        if not n_pending:
            break
        pending = sets.join(
            broadcast_if_few_rows(members.filter(needs_split), n_pending), "node"
        )
    return (
        reduce(DataFrame.union, leaf_buckets)
        .join(sets, "node")
        .selectExpr(
            "group",
            "node",
            "tokens",
            "1 AS copies",
            f"ceil(count / {_TILE_ROWS}) AS blocks",
        )
    )


def _get_component_members(roots: DataFrame) -> DataFrame:
    """Return `node` and `group` for all linked nodes, including the roots."""
    return roots.union(roots.select("root", "root").distinct()).toDF("node", "group")


def _with_texts(members: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Join candidate group members to their texts, as input for `_compare_in_tiles`."""
    members = settle(members.join(sets.drop("digest", "tokens"), "node"))
    tile_load = F.sum(least(col("size") / _TILE_SHINGLES + 1 / _TILE_ROWS, lit(1.0)))
    block_counts = members.groupBy("group").agg(ceil(tile_load).alias("blocks"))
    return (
        select_keyed_texts(docs)
        .join(
            materialize_for_join(lookup_join(members, block_counts, "group")),
            DOCUMENT_KEY,
        )
        .select("group", "node", "copies", "blocks", text_bytes().alias("content"))
        .distinct()
    )


def _compare_in_tiles(
    members: DataFrame, compare: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Compare all pairs within each `group`, after partitioning it into `blocks` blocks.

    A tile is a single block or a pair of blocks. `compare` returns the tile's boolean similarity
    matrix. The result has one row for each tile in which a `node` has matches: `least` is the
    minimum node in its component, and `linked` is the sum of `copies` over the nodes it matches.
    """
    tiles = (
        members.withColumn("block", pmod(xxhash64("node"), "blocks"))
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
    )

    def find_tile_links(tile: pa.RecordBatch) -> np.ndarray:
        nodes = tile["node"].to_numpy()
        is_similar = compare(tile)
        sides = nodes if tile["low"][0] == tile["high"][0] else tile["block"].to_numpy()
        is_similar &= sides[:, None] != sides
        link_counts = is_similar @ tile["copies"].to_numpy()
        return np.column_stack(
            [nodes, nodes[_label_components(is_similar)], link_counts]
        )[link_counts > 0]

    def process_tiles(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = map(find_tile_links, tiles)
        while chunk := [*islice(results, 256)]:
            yield pa.record_batch(
                [*np.concatenate(chunk).T], ["node", "least", "linked"]
            )

    output_schema = "node bigint, least bigint, linked bigint"
    return map_groups(
        tiles, ["group", "low", "high"], process_tiles, output_schema, order=["node"]
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the minimum index in its component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (new_labels == labels).all():
            return labels
        np.minimum.at(new_labels, labels, new_labels.copy())
        labels = new_labels[new_labels]


def _hash_shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word n-gram hashes of all texts, and each text's offsets."""
    words = windows.Words(texts)
    word_counts = np.diff(words.bounds)
    offsets = windows.lengths_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[windows.concat_ranges(offsets[:-1], word_counts)] = words.codes
    starts = windows.window_starts(offsets, width)
    return windows.window_hashes(padded, width)[starts], np.searchsorted(
        starts, offsets
    )


def _compute_sketches(width: int, texts: list[bytes]) -> pa.Array:
    shingles, offsets = _hash_shingles(texts, width)
    sizes = np.diff(offsets)
    hashes32 = shingles.astype(np.uint32)
    tokens = np.zeros((len(texts), _TOKENS), np.uint32)
    factors = (
        windows.mix64(np.arange(1, _TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    starts = offsets[:-1][sizes > 0]
    tokens[sizes > 0] = np.transpose(
        [np.minimum.reduceat(hashes32 * f, starts) for f in factors]
    )
    return make_struct_array(
        digest=pa.array(
            map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1])), pa.binary()
        ),
        size=sizes,
        tokens=pa.array(map(bytes, tokens), pa.binary()),
    )


def _compare_sketches(needed: int, tile: pa.RecordBatch) -> np.ndarray:
    tokens = np.frombuffer(b"".join(tile["tokens"].to_pylist()), np.uint32).reshape(
        -1, _TOKENS
    )
    chunks = (tokens[start : start + 64, None] for start in range(0, len(tokens), 64))
    match_counts = np.concatenate(
        [(chunk == tokens).sum(axis=2, dtype=np.uint8) for chunk in chunks]
    )
    return match_counts >= needed


def _compare_shingles(similarity: SimilarityConfig, tile: pa.RecordBatch) -> np.ndarray:
    """Check exact Jaccard similarity using products of the shared n-gram incidence matrix."""
    shingles, offsets = _hash_shingles(
        tile["content"].to_pylist(), similarity.shingle_words
    )
    n_docs = len(tile)
    flat_indices = np.unique(shingles, return_inverse=True)[1] * n_docs
    flat_indices = np.sort(
        flat_indices + np.repeat(np.arange(n_docs), np.diff(offsets))
    )
    columns, rows = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], n_docs
    )
    sizes = np.bincount(rows, minlength=n_docs)

    is_shared = np.bincount(columns) > 1
    rows = rows[is_shared[columns]]
    columns = np.cumsum(is_shared)[columns[is_shared[columns]]] - 1
    overlaps = np.zeros((n_docs, n_docs))
    chunk_size = (1 << 21) // n_docs + 1
    for start in range(0, is_shared.sum(), chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((n_docs, columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps >= (similarity.threshold - _TOLERANCE) * (
        sizes[:, None] + sizes - overlaps
    )
