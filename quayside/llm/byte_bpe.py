"""Backtracking byte-level BPE that produces the same token ids as rank-ordered pair merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that running BPE on the pair's bytes yields the same two tokens. The encoder therefore tries
the longest matching token first and falls back to shorter ones until it finds one compatible with
the previous token. Only one valid sequence ends at each position, so encoding takes linear time.
"""

import base64
import math
import os
import struct
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, size

from quayside.llm.batches import chunk_by_size, make_struct_array
from quayside.llm.corpus import read_table, text_bytes, with_derived_columns
from quayside.llm.windows import lengths_to_offsets

# Pre-tokenizes into contractions, words, numbers, punctuation and whitespace; no token spans pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHE_ENTRIES = 1_000_000
_MAX_CACHED_PIECE_CHARS = 64


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """Column functions for encoding text to token ids and decoding them.

    `ranks` must contain all 256 single-byte tokens. The vocabulary is broadcast, so no shuffle
    is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte")
        self._tables = spark.sparkContext.broadcast(build_vocabulary_tables(ranks))
        self._pattern = pattern

    def encode(self, text: Column) -> Column:
        """Encode text of any length to token ids, without special tokens.

        Null or empty text yields an empty array. Invalid UTF-8 is replaced with U+FFFD.
        """
        tables, pattern = self._tables, self._pattern

        @arrow_udf(returnType="array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = BacktrackingEncoder(*tables.value, pattern)
            for batch in batches:
                for chunk in chunk_by_size(pc.binary_length(batch).to_numpy()):
                    packed = [encoder.encode(text) for text in batch[chunk].to_pylist()]
                    offsets = lengths_to_offsets([len(ids) // 4 for ids in packed])
                    yield pa.ListArray.from_arrays(
                        offsets, np.frombuffer(b"".join(packed), "<i4")
                    )

        return encode(coalesce(text.cast("binary"), lit(b"")))

    def decode(self, ids: Column) -> Column:
        """Decode `ids` to bytes. Return null for null input or if any id is out of vocabulary."""
        tables = self._tables

        @arrow_udf(returnType="binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_Decoder(tables.value[0]), batches)

        return decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of token ids, packed as little-endian uint32, and their decoded bytes."""
        tables = self._tables

        @arrow_udf(returnType="packed binary, decoded binary")
        def pack_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode = _Decoder(tables.value[0])
            for ids in batches:
                packed = [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
                yield make_struct_array(
                    packed=pa.array(packed, pa.binary()), decoded=decode(ids)
                )

        return pack_and_decode(self.encode(text))


def load_default_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the codec for the 50,000-token vocabulary from the tokenizer directory."""
    return BytePairCodec(
        spark,
        read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)),
    )


def with_token_ids(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `token_ids` and `n_tokens`. Each row is encoded independently, using only its `text`."""
    return with_derived_columns(
        docs,
        codec.encode(col("text")),
        lambda ids: {"token_ids": ids, "n_tokens": size(ids).cast("bigint")},
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded bytes."""
    round_trip = load_default_codec(spark).round_trip(text_bytes())
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip.alias("trip"))
        .selectExpr(
            "doc_id",
            "length(trip.packed) DIV 4 AS n_tokens",
            "sha2(trip.packed, 256) AS ids_sha256",
            "sha2(trip.decoded, 256) AS decoded_sha256",
        )
    )


def build_vocabulary_tables(
    ranks: Mapping[bytes, int],
) -> tuple[dict[str, int], ahocorasick.Automaton]:
    """Build a rank lookup and a token trie. Keys are Latin-1 strings, as the trie rejects bytes.

    Each trie node stores the `(rank, length)` of every token along its path, longest first.
    """
    latin1_ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
    matches: dict[str, tuple] = {"": ()}
    trie = ahocorasick.Automaton()
    for prefix in sorted(
        {token[: end + 1] for token in latin1_ranks for end in range(len(token))}
    ):
        exact_match = (
            ((latin1_ranks[prefix], len(prefix)),) if prefix in latin1_ranks else ()
        )
        matches[prefix] = exact_match + matches[prefix[:-1]]
        trie.add_word(prefix, matches[prefix])
    return latin1_ranks, trie


class BacktrackingEncoder:
    """Encodes one text at a time, with bounded caches for pieces and token pair compatibility."""

    def __init__(
        self, ranks: dict[str, int], trie: ahocorasick.Automaton, pattern: str
    ):
        self._ranks, self._trie = ranks, trie
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._longest = max(map(len, ranks))
        self._split = regex.compile(pattern).findall
        self._pieces: dict[str, bytes] = {}
        self._pairs: dict[int, bool] = {}
        self._histories: dict[int, list[tuple[float, str, str]]] = {}

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text to token ids, packed as little-endian uint32."""
        get_cached = self._pieces.get
        encode_piece = self._encode_piece
        pieces = self._split(text.decode(errors="replace"), concurrent=False)
        return b"".join([get_cached(piece) or encode_piece(piece) for piece in pieces])

    def _encode_piece(self, piece: str) -> bytes:
        data = piece if piece.isascii() else piece.encode().decode("latin-1")
        ids = [self._ranks[data]] if data in self._ranks else self._backtrack(data)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= _MAX_CACHED_PIECE_CHARS:
            if len(self._pieces) >= _MAX_CACHE_ENTRIES:
                self._pieces.clear()
            self._pieces[piece] = packed
        return packed

    def _backtrack(self, data: str) -> list[int]:
        get_matches = self._trie.get
        prefix_len = self._trie.longest_prefix
        pair_cache = self._pairs
        ids, stack, position, candidates = [], [], 0, None
        while position < len(data):
            if candidates is None:
                lookahead = data[position : position + self._longest]
                candidates = iter(get_matches(lookahead[: prefix_len(lookahead)]))
            for token, length in candidates:
                compatible = pair_cache.get(ids[-1] << 32 | token) if ids else True
                if compatible or (
                    compatible is None and self._remember_pair(ids[-1], token)
                ):
                    ids.append(token)
                    stack.append((position, candidates))
                    position, candidates = position + length, None
                    break
            else:
                ids.pop()
                position, candidates = stack.pop()
        return ids

    def _remember_pair(self, left: int, right: int) -> bool:
        if len(self._pairs) >= _MAX_CACHE_ENTRIES:
            self._pairs.clear()
        compatible = self._pairs[left << 32 | right] = self._compatible(left, right)
        return compatible

    def _compatible(self, left: int, right: int) -> bool:
        """Replay both tokens' merges and check that no cross-boundary merge takes priority."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_rank, _, left_tail), (right_rank, right_head, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = self._ranks.get(left_tail + right_head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return (
                    left_tail == self._tokens[left]
                    and right_head == self._tokens[right]
                )
            if left_rank <= right_rank:
                left_rank, _, left_tail = next(left_steps)
            else:
                right_rank, right_head, _ = next(right_steps)

    def _history(self, token: int) -> list[tuple[float, str, str]]:
        """Return `(next merge rank, first part, last part)` for each BPE step within a token."""
        if token not in self._histories:
            parts, steps = [*self._tokens[token]], []
            while not steps or steps[-1][0] < math.inf:
                ranks = [
                    self._ranks.get(a + b, math.inf) for a, b in pairwise(parts)
                ] + [math.inf]
                merge_idx = ranks.index(min(ranks))
                steps.append((ranks[merge_idx], parts[0], parts[-1]))
                parts[merge_idx : merge_idx + 2] = [
                    "".join(parts[merge_idx : merge_idx + 2])
                ]
            self._histories[token] = steps
        return self._histories[token]


class _Decoder:
    def __init__(self, ranks: dict[str, int]):
        tokens = {rank: token.encode("latin-1") for token, rank in ranks.items()}
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )
