"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in Small Space", 2007).

Ranks are precomputed only for a sample of suffixes: those whose position, modulo the period, is in
the cover. For any two positions, a common offset smaller than the period shifts both into the
sample. Two suffixes that match for a full period can therefore be ordered by one rank comparison,
however long their common prefix is, and each bucket of suffixes can be sorted independently.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np

from quayside.llm.windows import sliding_uint64_view, concat_ranges

PERIOD = 64
# Every residue modulo the period is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_SAMPLED_AFTER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_COMMON_STEPS = (_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER).argmax(axis=2)
# Strings are copied and compared in chunks that fit in the CPU cache.
_COMPARED_BYTES = 120 * 1024


class SuffixSorter:
    """Sorts the suffixes of a text smaller than 2 GB, using working memory for one bucket."""

    def __init__(self, text: bytes, bucket_size: int = 32 * 1024):
        self._length = len(text)
        self._bucket_size = bucket_size
        self._padded = text + bytes(PERIOD)
        self._heads = sliding_uint64_view(self._padded, ">")
        self._prefixes = _substring_view(self._padded, PERIOD)
        self._random = np.random.default_rng(0)
        self._ranks = self._rank_sample()

    def sorted_buckets(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of `positions` in chunks of at most twice the bucket size."""
        order, heads = self._sort_by_head(positions)
        splitters = heads[self._bucket_size :: self._bucket_size]
        bucket_stack = np.split(order, np.searchsorted(heads, splitters, "right"))[::-1]
        while bucket_stack:
            bucket = bucket_stack.pop()
            if len(bucket) > 2 * self._bucket_size:
                bucket_stack += self._split(bucket)[::-1]
            elif len(bucket):
                yield self._break_ties(*self._sort_by_prefix(bucket))

    def openings(self, order: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of suffixes whose first `length` bytes differ from the previous suffix."""
        return reduce(np.bitwise_or, self._differing_bytes(order, length).T) != 0

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Ranks past the text's end are negative."""
        ranks = self._length - 1 - np.arange(self._length + PERIOD, dtype=np.int32)
        sample = np.add.outer(
            np.arange(0, self._length, PERIOD), DIFFERENCE_COVER
        ).ravel()
        order, _ = self._sort_by_head(sample[sample < self._length])
        order, is_group_start = self._sort_by_prefix(order)
        indices = np.arange(len(order))
        prefix_length = PERIOD
        while len(order):
            ranks[order] = np.maximum.accumulate(indices * is_group_start)
            is_tied = mark_ties(is_group_start)
            order, indices = order[is_tied], indices[is_tied]
            next_positions = order + prefix_length
            next_ranks = np.where(
                next_positions < self._length,
                ranks.take(next_positions, mode="clip"),
                self._length - 1 - next_positions,
            )
            order, is_group_start = _sort_and_group(
                (ranks[order].astype(np.int64) << 32) + next_ranks, order
            )
            prefix_length *= 2
        return ranks

    def _sort_by_head(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by head (the first eight bytes as a uint64); return positions and heads."""
        heads = self._heads[positions].astype(np.uint64)
        sort_indices = np.argsort(heads)
        return positions.take(sort_indices), heads.take(sort_indices)

    def _sort_by_prefix(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Refine a head-sorted order to `PERIOD` bytes and mark the start of each prefix group.

        String sorting is slow, so only groups with the same head but different prefixes are sorted.
        """
        diff_bits = self._differing_bytes(order, PERIOD).ravel()
        is_group_start = diff_bits != 0
        is_new_head = diff_bits & 0xFF != 0
        group_ids = np.cumsum(is_new_head)
        needs_sort = np.zeros(len(order) + 1, bool)
        needs_sort[group_ids.compress(is_group_start & ~is_new_head)] = True
        indices = np.flatnonzero(needs_sort.take(group_ids))
        suffixes = order.take(indices)
        suffixes = suffixes.take(
            np.argsort(_take_strings(self._prefixes, suffixes), kind="stable")
        )
        order[indices], is_group_start[indices] = suffixes, self.openings(
            suffixes, PERIOD
        )
        return order, is_group_start

    def _differing_bytes(self, order: np.ndarray, length: int) -> np.ndarray:
        """Return a bitmask per suffix, in 64-bit words, marking which of its first `length` bytes
        differ from the previous suffix. All `length` bits are set for the first suffix.
        """
        num_words = (length + 63) // 64
        strings = _substring_view(self._padded, 64 * num_words)
        chunk_size = _COMPARED_BYTES // (64 * num_words) + 1
        diff_bits = np.full((len(order), num_words), 2**64 - 1, np.uint64)
        for start in range(1, len(order), chunk_size):
            chunk_bytes = _take_strings(
                strings, order[start - 1 : start + chunk_size]
            ).view(np.uint8)
            packed = np.packbits(
                chunk_bytes[64 * num_words :] != chunk_bytes[: -64 * num_words],
                bitorder="little",
            )
            diff_bits[start : start + chunk_size] = packed.view("<u8").reshape(
                -1, num_words
            )
        diff_bits[:, -1] &= 2 ** (length - 64 * (num_words - 1)) - 1
        return diff_bits

    def _break_ties(self, order: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
        """Quicksort all groups of suffixes with a shared prefix, one vectorized level at a time."""
        group_starts = np.flatnonzero(is_group_start)
        sizes = np.diff(group_starts, append=len(order))
        while True:
            self._order_pairs(order, group_starts.compress(sizes == 2))
            group_starts = group_starts.compress(sizes > 2)
            sizes = sizes.compress(sizes > 2)
            if not len(sizes):
                return order
            indices = concat_ranges(group_starts, sizes)
            suffixes = order.take(indices)
            pivots = order.take(
                group_starts
                + (self._random.random(len(sizes)) * sizes).astype(np.int64)
            )
            comparisons = self._compare_ranks(suffixes, pivots.repeat(sizes))
            partition_ids = np.arange(1, 3 * len(sizes), 3).repeat(sizes) + comparisons
            order[indices] = np.sort(partition_ids << 32 | suffixes) & 0xFFFFFFFF
            partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes))
            left_sizes = partition_sizes[::3]
            right_sizes = partition_sizes[2::3]
            group_starts = np.append(group_starts, group_starts + sizes - right_sizes)
            sizes = np.append(left_sizes, right_sizes)

    def _order_pairs(self, order: np.ndarray, pair_starts: np.ndarray) -> None:
        """Sort groups of two in place. Most groups are pairs, and these need no pivot."""
        to_swap = pair_starts.compress(
            self._compare_ranks(order.take(pair_starts), order.take(pair_starts + 1))
            > 0
        )
        order[to_swap], order[to_swap + 1] = order.take(to_swap + 1), order.take(
            to_swap
        )

    def _split(self, bucket: np.ndarray) -> list[np.ndarray]:
        """Partition a bucket into suffixes less than, equal to and greater than a random pivot."""
        pivot = self._random.choice(bucket, 1)
        comparisons = []
        for chunk in np.array_split(bucket, len(bucket) // self._bucket_size):
            prefixes = self._prefixes[chunk]
            pivot_prefix = self._prefixes[pivot]
            prefix_cmp = np.where(prefixes < pivot_prefix, -1, 1)
            rank_cmp = self._compare_ranks(chunk, pivot)
            comparisons.append(
                np.where(prefixes == pivot_prefix, rank_cmp, prefix_cmp).astype(np.int8)
            )
        return [bucket[np.concatenate(comparisons) == sign] for sign in (-1, 0, 1)]

    def _compare_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first `PERIOD` bytes are equal, returning -1, 0 or 1."""
        offsets = _COMMON_STEPS.take(
            (left & PERIOD - 1) * PERIOD + (right & PERIOD - 1)
        )
        return np.sign(
            self._ranks.take(left + offsets) - self._ranks.take(right + offsets)
        )


def mark_group_starts(keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each group of consecutive equal keys."""
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = keys[1:] != keys[:-1]
    return is_group_start


def mark_ties(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the items in groups with more than one member."""
    return ~(is_group_start & np.roll(is_group_start, -1))


def _substring_view(text: bytes, length: int) -> np.ndarray:
    """Return a zero-copy view of every `length`-byte substring of `text`."""
    return np.ndarray(max(len(text) - length + 1, 0), f"S{length}", text, strides=(1,))


def _take_strings(strings: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return `strings[positions]`, copied as raw bytes because that is faster in NumPy."""
    return strings.view(f"V{strings.itemsize}")[positions].view(strings.dtype)


def _sort_and_group(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values sorted by key and a mask marking the start of each group of equal keys."""
    order = np.argsort(keys, kind="stable")
    return values.take(order), mark_group_starts(keys.take(order))
