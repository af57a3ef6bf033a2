"""Corpus-wide removal of exact and near-duplicate lines, such as menus and notices.

Exact duplicates are collapsed first. The remaining lines are bucketed by MinHash bands, the Jaccard
similarity of their character shingles is verified exactly, and union-find merges the matches into
connected components. The first line of each component is kept. Everything runs in Spark SQL.

A bucket is never expanded into all its pairs. Each member is verified against the bucket's leader,
which resolves nearly all of them. Only members still outside the leader's component are then
compared with the others, block by block and after a bitmap prefilter that has no false negatives.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    encode,
    explode,
    expr,
    get,
    getbit,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quayside.functions.binding import let
from quayside.llm.corpus import (
    DOCUMENT_KEY,
    repartition_by_keys,
    in_columns,
    select_keyed_texts,
    read_table,
    settle,
    materialize_for_join,
    make_temp_column_name,
    with_derived_columns,
    join_document_results,
)
from quayside.llm.union_find import find_roots, with_root
from quayside.operators.joins import lookup_join
from quayside.operators.reuse import with_columns_once

# Must be a power of two. Any larger and the generated method is too long for the JVM to compile.
_SHINGLES_PER_ROW = 32
_BITMAP_WORDS = 16
_BLOCK_LINES = 1024
_TOLERANCE = 1e-9


class LineSimilarityConfig(NamedTuple):
    """Similarity threshold and MinHash LSH parameters for lines. With the defaults, a pair shares
    a band with probability 0.997 at the threshold, and 0.9995 at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_chars: int = 10
    bands: int = 8
    band_rows: int = 3


class _Shingler(NamedTuple):
    """Extracts shingles from a fixed-`width` encoding, since indexing into UTF-8 is O(n)."""

    charset: str
    width: int
    shingle_chars: int

    def rows(self, lines: DataFrame) -> DataFrame:
        """Explode `lines` into one row per `_SHINGLES_PER_ROW` shingles of the `line` column.

        Row expressions support codegen, unlike lambdas on arrays, and batching many shingles per
        row amortizes the aggregation cost.
        """
        last_offset = (
            f"greatest(length(wide) - {self.width * self.shingle_chars - 1}, 1)"
        )
        offsets = f"sequence(1, last, {self.width * _SHINGLES_PER_ROW})"
        return (
            with_columns_once(lines, wide=encode("line", self.charset))
            .selectExpr("*", f"{last_offset} AS last")
            .selectExpr("*", f"explode({offsets}) AS offset")
        )

    def hashes(self) -> list[str]:
        """Return SQL expressions for the 64-bit hashes of a row's shingles. The last row of a line
        is padded with its last shingle."""
        # These bits are zero in `offset`, so bitwise OR acts as addition without an overflow check.
        starts = (
            f"least(offset | {self.width * n}, last)" for n in range(_SHINGLES_PER_ROW)
        )
        shingle_bytes = self.width * self.shingle_chars
        return [
            f"xxhash64(substring(wide, {start}, {shingle_bytes}))" for start in starts
        ]


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Remove from `text` all but the first line of each component of similar lines, and add
    `removed_lines`, the zero-based numbers of the lines removed.

    Lines are split on line feeds, compared in full without normalization, and ordered by `doc_id`
    and line number. A line shorter than a shingle matches only exact duplicates. Blank lines and
    null or empty texts are preserved. Rows with a null id are skipped. Duplicate rows count as one
    document, and different texts sharing an id are ordered arbitrarily but deterministically.
    """
    with in_columns(_distinct_lines(docs, similarity)) as lines:
        kept = _find_first_occurrences(docs, lines, similarity).select("place.*")
        kept = settle(_build_line_masks(kept))
    # Never broadcast the masks, as there is a row for nearly every document.
    return _keep_lines(docs, kept.hint("shuffle_hash"))


def drop_repeated_lines(
    docs: DataFrame, similarity: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Deduplicate the lines of `docs` with `dedup_lines`, and drop documents that become blank."""
    wrapped = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    return (
        dedup_lines(wrapped, similarity)
        .filter((size("removed_lines") == 0) | _has_content(col("text")))
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text and the numbers of the removed lines."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("removed_lines").cast("bigint").alias("n_removed"),
        array_join("removed_lines", ",").alias("removed_lines"),
        "text",
    )


def _distinct_lines(docs: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    """Return each distinct line's id (`node`), first position (`place`) and per-band `buckets`.

    `place` also carries `nonempty`, the number of non-empty lines in its document.
    """
    position_cols = [*DOCUMENT_KEY, "number", "nonempty"]
    split_docs = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, split("text", "\n").alias("lines")
    )
    # Collapse exact duplicates before shingling. The rows stay partitioned by line, so
    # aggregating each line's MinHash values needs no second shuffle.
    lines = (
        with_columns_once(split_docs, nonempty=size(array_remove("lines", "")))
        .select(
            *DOCUMENT_KEY, "nonempty", posexplode_outer("lines").alias("number", "line")
        )
        .filter(_has_content(col("line")))
        .groupBy(xxhash64("line").alias("digest"), crc32("line").alias("checksum"))
        .agg(
            F.min(struct(*position_cols, "line")).alias("first"),
            count("*").alias("copies"),
        )
        .select("digest", "checksum", "copies", "first.*")
    )
    # UTF-16 halves the bytes to hash. Unlike verification, it counts non-BMP characters twice.
    shingler = _Shingler("UTF-16LE", 2, similarity.shingle_chars)
    hash_cols = {
        f"hash_{n}": expr(hash_sql) for n, hash_sql in enumerate(shingler.hashes())
    }
    hashes = shingler.rows(lines).withColumns(hash_cols)
    # Each XOR mask permutes the hash order. Widely spaced masks select widely spaced minima.
    n_hashes = similarity.bands * similarity.band_rows
    masks = [(i << 32) // n_hashes - 2**31 for i in range(n_hashes)]
    # Spark evaluates subexpressions common to all aggregates once, but would copy plain columns
    # for each aggregate, so extract the upper 32 bits inside the aggregates.
    upper_halves = [f"int({name} >> 32)" for name in hash_cols]
    masked = (
        ", ".join(f"{half} ^ int({mask})" for half in upper_halves) for mask in masks
    )
    minhashes = (
        expr(f"min(least({values})) AS min_{n}") for n, values in enumerate(masked)
    )
    buckets = (
        xxhash64(
            lit(band), *(f"min_{i}" for i in range(band, n_hashes, similarity.bands))
        )
        for band in range(similarity.bands)
    )
    # Give the most frequent lines the lowest ids so that they become bucket leaders: they are the
    # originals that the variants are most similar to.
    node = monotonically_increasing_id() - shiftleft(least("copies", lit(127)), 56)
    return (
        hashes.groupBy("digest", "checksum", "copies", *position_cols)
        .agg(*minhashes)
        .select(node, struct(*position_cols), array(*buckets))
        .toDF("node", "place", "buckets")
    )


def _find_first_occurrences(
    docs: DataFrame, lines: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return the first position (`place`) in each connected component of similar `lines`."""
    members = _bucket_members(lines)
    positions = lines.select("node", "place")
    candidate_nodes = materialize_for_join(members.select("node").distinct())
    candidates = settle(positions.join(candidate_nodes, "node"))
    texts = _lookup_line_texts(docs, candidates)

    leader_pairs = members.filter("node != leader").select(
        "node", col("leader").alias("other")
    )
    roots = find_roots(_verify_candidate_pairs(leader_pairs, texts, similarity))
    cross_links = _find_cross_component_links(
        with_root(members, materialize_for_join(roots)), texts, similarity
    )
    roots = find_roots(roots.union(cross_links))

    first_positions = (
        with_root(candidates, materialize_for_join(roots))
        .groupBy("root")
        .agg(F.min("place"))
    )
    return positions.join(candidate_nodes, "node", "anti").union(first_positions)


def _bucket_members(lines: DataFrame) -> DataFrame:
    """Return `bucket`, `node`, `leader` and `size` for each member of a non-singleton bucket."""
    entries = lines.select("node", explode("buckets").alias("bucket"))
    min_max_aggs = F.min("node").alias("leader"), F.max("node").alias("last")
    buckets = (
        entries.groupBy("bucket")
        .agg(*min_max_aggs, count("*").alias("size"))
        .filter("size > 1")
    )
    buckets = settle(buckets)
    # Most buckets hold two lines, which the min and max identify without a join.
    pair_members = buckets.filter("size = 2").withColumn(
        "node", explode(array("leader", "last"))
    )
    large_bucket_members = entries.join(
        materialize_for_join(buckets.filter("size > 2")), "bucket"
    )
    return settle(pair_members.unionByName(large_bucket_members).drop("last"))


def _lookup_line_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Return `node` and its `line` text for each position in `places`."""
    line_refs = collect_list(struct("node", "number")).alias("wanted")
    refs_by_doc = places.select("node", "place.*").groupBy(*DOCUMENT_KEY).agg(line_refs)

    def select_lines(lines: Column) -> Column:
        return transform(
            "wanted", lambda ref: ref.withField("line", get(lines, ref["number"]))
        )

    return settle(
        select_keyed_texts(docs)
        .join(materialize_for_join(refs_by_doc, 32 * size("wanted")), DOCUMENT_KEY)
        .select(inline(let(split("text", "\n"), select_lines)))
        .select("node", "line")
        .distinct()
    )


def _find_cross_component_links(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return the similar pairs within a bucket that connect two different components."""
    members = members.filter("size > 2")
    leader_root = F.min(when(col("node") == col("leader"), col("root"))).alias(
        "leading"
    )
    bucket_stats = members.groupBy("bucket").agg(
        leader_root, (F.min("root") < F.max("root")).alias("split")
    )
    members = settle(
        members.filter("node != leader")
        .join(materialize_for_join(bucket_stats.filter("split")), "bucket")
        .selectExpr(
            "bucket",
            "node",
            "root",
            "root != leading AS is_stray",
            f"ceil(size / {_BLOCK_LINES}) AS blocks",
        )
    )
    member_texts = settle(
        texts.join(materialize_for_join(members.select("node").distinct()), "node")
    )
    members = settle(
        members.join(_build_shingle_bitmaps(member_texts, similarity), "node")
    )

    blocked = members.withColumn("block", pmod(xxhash64("node"), "blocks"))
    unmatched = members.filter("is_stray").selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS block"
    )
    # Each differing bit implies a shingle unique to one line, and similar lines have few of those.
    hamming_distance = sum(
        expr(f"bit_count(a.bits_{i} ^ b.bits_{i})") for i in range(_BITMAP_WORDS)
    )
    max_diff_ratio = (1 - similarity.threshold) / (
        1 + similarity.threshold
    ) + _TOLERANCE
    pairs = (
        unmatched.alias("a")
        .join(blocked.alias("b"), ["bucket", "block"])
        .filter("a.root != b.root AND (a.node < b.node OR NOT b.is_stray)")
        .filter(hamming_distance <= expr("a.shingles + b.shingles") * max_diff_ratio)
        .selectExpr(
            "greatest(a.node, b.node) AS node", "least(a.node, b.node) AS other"
        )
    )
    return _verify_candidate_pairs(pairs, member_texts, similarity)


def _build_shingle_bitmaps(
    texts: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Count each line's distinct `shingles` and build a bitmap in which each flips one bit."""
    word_aggs = (
        expr(f"bit_or(IF(word = {word}, bits, 0)) AS bits_{word}")
        for word in range(_BITMAP_WORDS)
    )
    # Group by word first so that each shingle updates one bitmap word instead of all of them.
    return (
        _extract_shingles(
            repartition_by_keys(texts, "node"), ["node"], similarity, own="line"
        )
        .select("node", explode(array_distinct("own")).alias("shingle"))
        .select("node", pmod(F.hash("shingle"), lit(64 * _BITMAP_WORDS)).alias("bit"))
        .groupBy("node", expr("bit >> 6 AS word"))
        .agg(count("*").alias("shingles"), expr("bit_xor(shiftleft(1L, bit)) AS bits"))
        .groupBy("node")
        .agg(F.sum("shingles").alias("shingles"), *word_aggs)
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Filter `pairs(node, other)` to those whose exact Jaccard similarity meets the threshold."""
    pairs = lookup_join(
        pairs.distinct(), texts.toDF("other", "other_line"), "other", "inner"
    )
    pairs = repartition_by_keys(pairs, "node").join(texts, "node")
    shingled = _extract_shingles(
        pairs, ["node", "other"], similarity, own="line", theirs="other_line"
    )
    # Outside a lambda, set operations use codegen on unboxed primitives.
    with_union_size = with_columns_once(
        shingled, in_either=size(array_union("own", "theirs"))
    )

    def meets_threshold(overlap: Column) -> Column:
        return overlap / col("in_either") >= similarity.threshold - _TOLERANCE

    max_overlap = size("own") + size("theirs") - col("in_either")
    is_similar = when(
        meets_threshold(max_overlap),
        meets_threshold(size(array_intersect("own", "theirs"))),
    )
    return with_union_size.filter(is_similar).select("node", "other")


def _build_line_masks(places: DataFrame) -> DataFrame:
    """Mark a document `is_intact` if all its non-empty lines are in `places`. Otherwise build
    `flags`, a bitmask of 64-bit words with a bit set for each line in `places`."""
    doc_masks = (
        places.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY, expr("number >> 6 AS word"))
        .agg(
            expr("bit_or(shiftleft(1L, number)) AS bits"),
            F.max("nonempty").alias("nonempty"),
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            expr("sum(bit_count(bits)) = max(nonempty) AS is_intact"),
            expr("collect_list(struct(word, bits)) AS words"),
        )
    )
    missing = "array_except(sequence(0, array_max(words.word)), words.word)"
    flags = f"sort_array(words || transform({missing}, n -> struct(n AS word, 0L AS bits))).bits"
    return doc_masks.selectExpr(
        *DOCUMENT_KEY, "is_intact", f"IF(is_intact, NULL, {flags}) flags"
    )


def _keep_lines(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Filter each document to its blank lines and the lines whose `flags` bit is set in `kept`."""
    mask_col = make_temp_column_name(docs, "kept")
    flags = col(mask_col)["flags"]
    is_intact = col(mask_col)["is_intact"].eqNullSafe(True)

    def should_remove(line: Column, index: Column) -> Column:
        flag = getbit(get(flags, shiftright(index, 6)), index.bitwiseAND(63))
        return ~flag.eqNullSafe(1) & _has_content(line)

    def apply_mask(lines: Column) -> Column:
        removed_indices = transform(
            lines, lambda line, index: when(should_remove(line, index), index)
        )
        text = array_join(
            F.filter(lines, lambda line, index: ~should_remove(line, index)), "\n"
        )
        return let(
            array_compact(removed_indices),
            lambda removed: struct(
                removed.alias("removed"), when(size(removed) > 0, text).alias("text")
            ),
        )

    return with_derived_columns(
        join_document_results(docs, kept, lambda result: {mask_col: result}),
        when(
            col("doc_id").isNotNull() & ~is_intact, let(split("text", "\n"), apply_mask)
        ),
        lambda filtered: {
            "removed_lines": coalesce(filtered["removed"], array()),
            "text": coalesce(filtered["text"], "text"),
        },
    ).drop(mask_col)


def _extract_shingles(
    rows: DataFrame, key: list[str], similarity: LineSimilarityConfig, **line_cols: str
) -> DataFrame:
    """Return the unique `key` and an unordered shingle array for each `output=input` column pair.

    `rows` should already be partitioned by `key` to avoid shuffling the shingles.
    """
    shingler = _Shingler("UTF-32", 4, similarity.shingle_chars)
    lines = rows.select(
        *key, posexplode(array(*line_cols.values())).alias("side", "line")
    )
    remaining = f"int((last - offset) DIV {shingler.width}) + 1"
    row_hashes = expr(f"slice(array({', '.join(shingler.hashes())}), 1, {remaining})")
    shingle_aggs = (
        expr(f"flatten(collect_list(hashes) FILTER (WHERE side = {side})) AS {name}")
        for side, name in enumerate(line_cols)
    )
    return (
        with_columns_once(shingler.rows(lines), hashes=row_hashes)
        .groupBy(*key)
        .agg(*shingle_aggs)
    )


def _has_content(text: Column) -> Column:
    # Whitespace sorts before "!", so checking the first byte nearly always avoids decoding.
    return (text >= "!") | text.rlike(r"\S")
