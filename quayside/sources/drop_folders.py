"""What a shipping task does to one drop folder or file. Every step is safe to repeat.

Each function takes a row as a dictionary and yields the rows that describe what it did.
"""

import posixpath
import sys
import time
import uuid
from collections.abc import Collection, Iterator
from datetime import datetime
from itertools import count

from pyarrow.fs import FileInfo
from pyspark import cloudpickle

from quayside.conventions import ARCHIVE, EMPTY, FAILED, MARKER_FILE, SUCCESS
from quayside.sources.file_trees import FileTree


def list_subfolders(source: FileTree, parent: dict) -> Iterator[dict]:
    """The folders directly in a folder."""
    entries = source.entries(parent["folder"])
    return ({"folder": entry.base_name} for entry in entries if not entry.is_file)


def list_if_ready(
    source: FileTree, in_parts: Collection[str], row: dict
) -> Iterator[dict]:
    """The files of a ready folder, marker included, each with its place in the day's archive."""
    folder = row["folder"]
    marker = source.info(posixpath.join(folder, MARKER_FILE))
    if not marker.is_file:
        return
    archive = posixpath.join(folder, ARCHIVE, f"{marker.mtime:%Y-%m-%d}")
    taken = {entry.base_name for entry in source.entries(archive)}
    entries = {entry.base_name: entry for entry in source.entries(folder)}
    for name in sorted(entries, key=lambda name: (name == MARKER_FILE, name)):
        if entries[name].is_file:
            pieces = [_version(entries[name])]
        else:
            parts = (
                source.files(posixpath.join(folder, name)) if name in in_parts else []
            )
            pieces = [_version(part) | {"part": part.base_name} for part in parts]
        if pieces:
            free = next(
                new
                for new in generate_archive_names(name, marker.mtime)
                if new not in taken
            )
            taken.add(free)
            file = row | {
                "name": name,
                "clock": marker.mtime,
                "archive_path": f"{archive}/{free}",
            }
            yield from (file | piece for piece in pieces)


def generate_archive_names(name: str, clock: datetime) -> Iterator[str]:
    """The names to try in the archive: the file's own, then with the time, then numbered too."""
    dot = name.rfind(".")
    stem, suffix = (name[:dot], name[dot:]) if 0 < dot < len(name) - 1 else (name, "")
    yield name
    yield f"{stem}_{clock:%H%M%S}{suffix}"
    yield from (f"{stem}_{clock:%H%M%S}_{number}{suffix}" for number in count(2))


def copy_to_store(source: FileTree, store: FileTree, piece: dict) -> Iterator[dict]:
    """Copy a file, or one part of one. A failure is reported, so that it stops no other copy."""
    started = time.monotonic()
    try:
        size, sha256 = source.copy_to(piece["file_path"], store, piece["blob_name"])
        outcome = {"size_bytes": size, "sha256": None if piece["part"] else sha256}
    except OSError as failure:
        outcome = {"error": repr(failure)}
    yield piece | outcome | {"copy_sec": time.monotonic() - started}


def archive_if_copied(source: FileTree, store: FileTree, file: dict) -> Iterator[dict]:
    """Move a file whose copy succeeded to the archive. A marker passes through untouched."""
    if file["is_marker"]:
        yield file
        return
    error = file["error"]
    try:
        # The planned archive path was free, so only an earlier attempt at this task has used it.
        if not error and not source.exists(file["archive_path"]):
            if source.modified_ns(file["file_path"]) != file["modified_ns"]:
                raise OSError(f"{file['file_path']} changed while it was being shipped")
            if file["is_in_parts"]:
                _move_stale_parts(source, store, file)
            source.move(file["file_path"], file["archive_path"])
    except OSError as failure:
        error = repr(failure)
    if error:
        unshipped = dict.fromkeys(["blob_name", "archive_path", "size_bytes", "sha256"])
        yield file | unshipped | {"status": FAILED, "error": error}
    else:
        yield file | {"status": SUCCESS}


def close_batch(
    source: FileTree, announce_in: FileTree | None, batch: dict
) -> Iterator[dict]:
    """Archive a folder's marker if all its files were shipped, after announcing them if asked."""
    status = FAILED if batch["failed"] else SUCCESS if batch["shipped"] else EMPTY
    marker = batch["marker"]
    # A marker with another time was dropped during the run, for files this run has not seen.
    if status == SUCCESS and source.info(marker["file_path"]).mtime == marker["clock"]:
        if announce_in:
            announce_in.write(marker["blob_name"], [])
        source.move(marker["file_path"], marker["archive_path"])
    yield batch | {"status": status, "marker_kept": source.exists(marker["file_path"])}


def _version(file: FileInfo) -> dict:
    return {"size_bytes": file.size, "modified_ns": file.mtime_ns}


def _move_stale_parts(source: FileTree, store: FileTree, file: dict) -> None:
    """Parts left by an earlier batch that was never loaded would be read as part of this one."""
    stored = file["blob_name"]
    aside = posixpath.join(file["folder"], "_superseded", uuid.uuid4().hex)
    for part in store.file_names(stored) - source.file_names(file["file_path"]):
        store.move(f"{stored}/{part}", f"{aside}/{posixpath.basename(stored)}/{part}")


# This code travels with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
