"""The subset of `Storage` needed for leases and archiving, usable inside Spark tasks."""

import hashlib
import posixpath
import sys
from pathlib import Path

from pyarrow import fs
from pyspark import cloudpickle

from quayside.sources.file_trees import FileTree

# Object stores have no directory rename, so their folders must be moved file by file.
_DIRECTORY_RENAME_FILESYSTEMS = ("local", "hdfs")


class BucketStorage:
    """File operations on paths under `bucket`, whose absolute, percent-encoded URI is `uri`.

    Listings and version stamps match those of `Storage`, so either can resume the other's work.
    """

    def __init__(self, bucket: str, uri: str):
        self.tree = FileTree(uri)
        self._prefix = f"{bucket}/"

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self.tree.exists(self._relative(path))

    def is_file(self, path: str) -> bool:
        """Return whether `path` exists and is a file."""
        return self.tree.info(self._relative(path)).is_file

    def modified_at(self, path: str) -> float | None:
        """Return a file's modification time in epoch seconds, or None if `path` is not a file."""
        info = self.tree.info(self._relative(path))
        return info.mtime_ns / 10**9 if info.is_file else None

    def stamp(self, path: str) -> str | None:
        """Return a version stamp that changes when `path` is rewritten, or None if missing."""
        info = self.tree.info(self._relative(path))
        if info.type == fs.FileType.NotFound:
            return None
        if info.is_file:
            return f"{info.size} bytes at {info.mtime_ns // 10**6}"
        versions = [(name, self.stamp(f"{path}/{name}")) for name in self.names(path)]
        return hashlib.sha256(repr(versions).encode()).hexdigest()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, excluding Hadoop's local checksum files."""
        names = sorted(
            entry.base_name for entry in self.tree.entries(self._relative(folder))
        )
        if not self._is_local():
            return names
        return [
            name
            for name in names
            if not (name.startswith(".") and name.endswith(".crc"))
        ]

    def move(self, source: str, destination: str) -> None:
        """Move a folder, or a file and its checksum, without overwriting the destination."""
        if self.tree.system.type_name not in _DIRECTORY_RENAME_FILESYSTEMS and (
            names := self.names(source)
        ):
            for name in names:
                self.move(f"{source}/{name}", f"{destination}/{name}")
            return
        self.tree.move(self._relative(source), self._relative(destination))
        crc_paths = [
            _get_checksum_path(self._relative(path)) for path in (source, destination)
        ]
        if self._is_local() and self.tree.exists(crc_paths[0]):
            self.tree.move(*crc_paths)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        return b"".join(self.tree.read(self._relative(path))).decode()

    def write_text(self, path: str, text: str = "") -> None:
        """Create or overwrite a small file."""
        with self.tree.system.open_output_stream(
            self._prepare(path), compression=None
        ) as stream:
            stream.write(text.encode())

    def publish_text(self, path: str, text: str) -> None:
        """Write a file atomically, so readers never see partial content."""
        self.tree.write(self._relative(path), [text.encode()])

    def create_exclusively(self, path: str) -> bool:
        """Create an empty file if it does not exist, and return whether it was created.

        This is atomic only on a mounted file system. Elsewhere PyArrow must check, then create.
        """
        if self._is_local():
            try:
                Path(self._prepare(path)).touch(exist_ok=False)
            except FileExistsError:
                return False
        elif self.exists(path):
            return False
        else:
            self.write_text(path)
        return True

    def _is_local(self) -> bool:
        return self.tree.system.type_name == "local"

    def _prepare(self, path: str) -> str:
        """Create a file's parent folder and return the file's full file system path."""
        full_path = f"{self.tree.root}/{self._relative(path)}"
        self.tree.system.create_dir(posixpath.dirname(full_path))
        return full_path

    def _relative(self, path: str) -> str:
        if not path.startswith(self._prefix):
            raise OSError(f"{path} is not in {self._prefix}")
        return path.removeprefix(self._prefix)


def _get_checksum_path(path: str) -> str:
    folder, name = posixpath.split(path)
    return posixpath.join(folder, f".{name}.crc")


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
