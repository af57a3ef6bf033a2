"""Helpers for processing Arrow data in size-bounded chunks on the executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from quayside.llm.corpus import repartition_by_keys

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024


def chunk_by_size(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split items into contiguous slices, each totalling at most `limit` plus its last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], col_name: str
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of `batches`, chunked by the byte size of a binary column."""
    for batch in batches:
        for row_slice in chunk_by_size(pc.binary_length(batch[col_name]).to_numpy()):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to chunks of non-null binary values."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for row_slice in chunk_by_size(pc.binary_length(array).to_numpy()):
                yield func(array[row_slice].to_pylist())

    return arrow_udf(apply, return_type)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to each partition, passing one complete group per record batch.

    Keys must be non-null integers, and the caller must ensure that groups are small. Unlike
    `applyInArrow`, this has no fixed per-group overhead, which matters for millions of tiny groups.
    """

    def key_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch.slice(start, end - start)

    def iter_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(key_slices(batches), key=itemgetter(0)):
            slices = [batch_slice for _, batch_slice in group]
            yield slices[0] if len(slices) == 1 else pa.concat_batches(slices)

    sorted_df = repartition_by_keys(df, *keys).sortWithinPartitions(*keys, *order)
    return sorted_df.mapInArrow(lambda batches: func(iter_groups(batches)), schema)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays([*fields.values()], [*fields])
