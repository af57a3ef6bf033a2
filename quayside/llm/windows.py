"""Vectorized NumPy operations on the words, sliding windows and spans of a batch of texts.

The texts in a chunk are concatenated. `bounds` holds the start offset of each text followed by
the total length, measured in bytes or words depending on the context.
"""

from collections.abc import Callable, Sequence

import numpy as np
from numpy.typing import DTypeLike

_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Number of 64-bit values per tile, small enough to stay in the CPU cache between passes.
_TILE_SIZE = 12 * 1024

# Table for `bytes.translate`: lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
WORD_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class Words:
    """A batch of texts split into words on ASCII whitespace.

    `codes` are 64-bit hashes of the words, `starts` and `ends` their byte offsets in `joined`,
    and `origins` the byte offsets of the texts.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.joined, self.origins = join_padded(texts)
        data = np.frombuffer(self.joined, np.uint8)
        is_whitespace = (data == 32) | (data - np.uint8(9) < 5)
        word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.codes = _hash_ranges(self.joined, self.starts, self.ends)

    def byte_ranges(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word index ranges to end-exclusive byte ranges in `joined`."""
        return self.starts[first_indices], self.ends[last_indices]


class Bytes:
    """A batch of texts split into bytes, to be used like `Words`. Each byte's code is its value."""

    def __init__(self, texts: Sequence[bytes]):
        self.joined = b"".join(texts)
        self.bounds = self.origins = lengths_to_offsets([len(text) for text in texts])
        self.codes = np.frombuffer(self.joined, np.uint8)

    def byte_ranges(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive byte index ranges to end-exclusive byte ranges in `joined`."""
        return first_indices, last_indices + 1


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of `lengths`: each item's start offset, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def join_padded(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """Return the texts joined with a space before each and nine at the end, and their `bounds`."""
    return b" ".join([b"", *texts, b" " * 8]), 1 + lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def sliding_uint64_view(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return a view of the uint64 starting at each byte offset of `data`, except the last seven."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` codes, including windows that cross text boundaries."""

    def hash_tile(tile: np.ndarray) -> np.ndarray:
        hashes = tile = tile.astype(np.uint64, copy=False)
        span = 1
        for bit in bin(width)[3:]:
            hashes = hashes[:-span] * pow(_BASE, span, 1 << 64) + hashes[span:]
            span = 2 * span
            if bit == "1":
                hashes = hashes[:-1] * _BASE + tile[span:]
                span = span + 1
        return mix64(hashes)

    return _apply_in_tiles(hash_tile, codes, width, np.uint64)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every sliding window of `width` values."""

    def compute_tile_minima(tile: np.ndarray) -> np.ndarray:
        span = 1
        while span < width:
            step = min(span, width - span)
            tile = np.minimum(tile[:-step], tile[step:])
            span = span + step
        return tile

    return _apply_in_tiles(compute_tile_minima, values, width, values.dtype)


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start positions of all windows of `width` units that fit within a single text."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])`."""
    bounds = lengths_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def find_text_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text that contains each position."""
    return np.searchsorted(bounds, positions, "right") - 1


def consecutive_runs(
    positions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last value of each consecutive run in sorted `positions`, per text."""
    breaks = np.flatnonzero(
        np.diff(positions + find_text_indices(bounds, positions)) != 1
    )
    run_starts = np.concatenate([positions[:1], positions[breaks + 1]])
    return run_starts, np.concatenate([positions[breaks], positions[-1:]])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, total: int) -> np.ndarray:
    """Return a mask of length `total` marking the positions covered by any end-exclusive span."""
    deltas = np.bincount(starts, minlength=total + 1) - np.bincount(
        ends, minlength=total + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def sums_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values of each text."""
    return np.diff(lengths_to_offsets(values)[bounds])


def _apply_in_tiles(
    window_func: Callable[[np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
    kind: DTypeLike,
) -> np.ndarray:
    """Apply `window_func` to all sliding windows of `width` values, `_TILE_SIZE` windows at a time."""
    results = np.empty(max(len(values) - width + 1, 0), kind)
    for start in range(0, len(results), _TILE_SIZE):
        results[start : start + _TILE_SIZE] = window_func(
            values[start : start + _TILE_SIZE + width - 1]
        )
    return results


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte blocks. Most words fit in a single block."""
    blocks = sliding_uint64_view(data)
    lengths = ends - starts

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        masked = blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(masked + remaining.view(np.uint64) * _BASE)

    hashes = hash_blocks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        counts = (lengths[long_indices] - 1) // 8
        offsets = np.repeat(starts[long_indices], counts) + 8 * concat_ranges(
            np.ones_like(counts), counts
        )
        tail_hashes = hash_blocks(
            offsets, np.repeat(ends[long_indices], counts) - offsets
        )
        hashes[long_indices] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(counts)[:-1]
        )
    return hashes
