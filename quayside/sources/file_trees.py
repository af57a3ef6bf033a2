"""Utilities for listing, copying and moving binary files inside Spark tasks.

Spark's `binaryFile` source is unsuitable: it skips hidden and empty files, loads each file into
memory, and has no sink.
"""

import hashlib
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.schemas import Schema, to_ddl

_CHUNK_BYTES = 8 * 1024 * 1024
_RECORDS_PER_BATCH = 10_000

_FILES_PER_TASK = 10_000
_BYTES_PER_TASK = 1024**3
# Files are hash partitioned, so extra tasks make a few large files less likely to share one.
_TASKS_PER_FILE = 2


class FileTree:
    """File operations under a root URI, using slash-separated relative paths."""

    def __init__(self, uri: str):
        self.system, root = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
        self.root = root.rstrip("/")

    def info(self, path: str) -> fs.FileInfo:
        """Return the type, size and modification time of `path`."""
        return self.system.get_file_info(f"{self.root}/{path}")

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self.info(path).type != fs.FileType.NotFound

    def entries(self, folder: str) -> list[fs.FileInfo]:
        """List a folder's immediate entries, or return an empty list if the folder is missing."""
        if self.info(folder).type != fs.FileType.Directory:
            return []
        return self.system.get_file_info(fs.FileSelector(f"{self.root}/{folder}"))

    def files(self, folder: str) -> list[fs.FileInfo]:
        """List the files in a folder, non-recursively."""
        return [entry for entry in self.entries(folder) if entry.is_file]

    def file_names(self, folder: str) -> set[str]:
        """Return the names of the files in a folder, non-recursively."""
        return {file.base_name for file in self.files(folder)}

    def modified_ns(self, path: str) -> int | None:
        """Return the mtime in nanoseconds of a file, or of the latest file directly in a folder."""
        info = self.info(path)
        files = [info] if info.is_file else self.files(path)
        return max((file.mtime_ns for file in files), default=None)

    def read(self, path: str) -> Iterator[bytes]:
        """Yield a file's raw bytes in chunks, without decompression regardless of its extension."""
        with self.system.open_input_stream(
            f"{self.root}/{path}", compression=None
        ) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                yield chunk

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Create or overwrite a file via a temporary file, so readers never see partial content."""
        folder = posixpath.dirname(f"{self.root}/{path}")
        temp_path = f"{folder}/.partial-{uuid.uuid4().hex}"
        self.system.create_dir(folder)
        stream = self.system.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                for chunk in chunks:
                    stream.write(chunk)
            self.system.move(temp_path, f"{self.root}/{path}")
        except OSError:
            self.system.delete_file(temp_path)
            raise

    def copy_to(
        self, path: str, target: "FileTree", target_path: str
    ) -> tuple[int, str]:
        """Copy a file to another tree and return the size and SHA-256 checksum of the copy."""
        target.write(target_path, self.read(path))
        size, digest = 0, hashlib.sha256()
        for chunk in target.read(target_path):
            size += len(chunk)
            digest.update(chunk)
        if size != self.info(path).size:
            raise OSError(f"{path} changed while it was being copied")
        return size, digest.hexdigest()

    def move(self, source: str, destination: str) -> None:
        """Move a file within the tree, raising `FileExistsError` if the destination exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        self.system.create_dir(posixpath.dirname(f"{self.root}/{destination}"))
        self.system.move(f"{self.root}/{source}", f"{self.root}/{destination}")


def flat_map_records(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], output_schema: Schema
) -> DataFrame:
    """Apply `func` to each row and flatten the results. Task retries call `func` again."""
    spark_schema = StructType.fromDDL(to_ddl(output_schema))
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for row in batch.to_pylist()
            for record in func(row)
        )
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def repartition_for_file_io(
    df: DataFrame, key: str, num_rows: int, size_bytes: int = 0
) -> DataFrame:
    """Repartition `num_rows` small rows that drive slow I/O on files totaling `size_bytes`.

    Work is spread across all cores. Large jobs get more tasks than cores, which keeps retries
    cheap and prompts an autoscaling cluster to scale out.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        num_cores, num_rows // _FILES_PER_TASK, size_bytes // _BYTES_PER_TASK
    )
    return df.repartition(max(1, min(num_tasks, num_rows * _TASKS_PER_FILE)), key)


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
