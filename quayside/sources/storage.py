"""File and folder operations on any file system accessible to the Spark session."""

import hashlib
import uuid
from datetime import UTC, datetime
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Storage:
    """A wrapper around Hadoop's `FileSystem` for listing, renaming and small text file I/O."""

    def __init__(self, spark: SparkSession):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._own_paths: set[str] = set()

    def uri(self, path: str) -> str:
        """Return the absolute, percent-encoded URI of `path`."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether `path` exists and is a file."""
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def modified_at(self, path: str) -> float | None:
        """Return a file's modification time in epoch seconds, or None if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        try:
            return fs.getFileStatus(hadoop_path).getModificationTime() / 1000
        except Py4JJavaError:
            if fs.exists(hadoop_path):
                raise
            return None

    def stamp(self, path: str) -> str | None:
        """Return a version stamp that changes when `path` is rewritten, or None if missing."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return None
        status = fs.getFileStatus(hadoop_path)
        if status.isFile():
            return _get_version_stamp(status)
        # Object stores have no folder modification times, so derive the stamp from the contents.
        entries, versions = fs.listStatus(hadoop_path), []
        for entry in entries:
            name = entry.getPath().getName()
            version = (
                _get_version_stamp(entry)
                if entry.isFile()
                else self.stamp(f"{path}/{name}")
            )
            versions.append((name, version))
        return hashlib.sha256(repr(sorted(versions)).encode()).hexdigest()

    def files_matching(self, pattern: str) -> list[str]:
        """Return the paths of files matching a Hadoop glob."""
        fs, hadoop_path = self._resolve(pattern)
        matches = fs.globStatus(hadoop_path) or []
        return [match.getPath().toString() for match in matches if match.isFile()]

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if the folder is missing."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents, if they are missing."""
        fs, hadoop_path = self._resolve(folder)
        fs.mkdirs(hadoop_path)

    def new_folder(self, parent: str, suffix: str) -> str:
        """Allocate a unique path under `parent`, timestamp-prefixed to sort chronologically."""
        folder = f"{parent}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}-{suffix}"
        self._own_paths.add(folder)
        return folder

    def reserve_folder(self, folder: str) -> bool:
        """Take ownership of `folder` if it does not exist; return whether this instance owns it."""
        if not self.exists(folder):
            self._own_paths.add(folder)
        return folder in self._own_paths

    def remove_own(self, path: str) -> None:
        """Delete a path owned through `new_folder`, `reserve_folder` or `create_exclusively`.

        Raise `PermissionError` for any path that this instance does not own.
        """
        if path not in self._own_paths:
            raise PermissionError(f"{path} was not made by this job")
        self._own_paths.remove(path)
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    def move(self, source: str, destination: str) -> None:
        """Move a file or folder, raising `FileExistsError` if the destination exists."""
        fs, hadoop_path = self._resolve(destination)
        if fs.exists(hadoop_path):
            raise FileExistsError(destination)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path_type(source), hadoop_path):
            raise OSError(f"Could not move {source} to {destination}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        """Create or overwrite a small file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a new file atomically, so readers never see partial content."""
        self.write_text(f"{path}.partial", text)
        self.move(f"{path}.partial", path)

    def create_exclusively(self, path: str) -> bool:
        """Atomically create an empty file if absent. Only one concurrent caller gets True."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path.getParent())
        try:
            if fs.getUri().getScheme() == "file":
                # Hadoop's local file system has a check-then-create race condition.
                Path(hadoop_path.toUri().getPath()).touch(exist_ok=False)
            else:
                fs.create(hadoop_path, False).close()
        except (FileExistsError, Py4JJavaError):
            if fs.exists(hadoop_path):
                return False
            raise
        self._own_paths.add(path)
        return True

    def _resolve(self, path: str):
        hadoop_path = self._path_type(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


def _get_version_stamp(status) -> str:
    return f"{status.getLen()} bytes at {status.getModificationTime()}"
