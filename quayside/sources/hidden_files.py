"""Support for reading input files whose names start with a dot or an underscore.

Spark's file sources silently skip these files, even when given an explicit path. As a workaround,
executors copy them under visible names to a job-specific staging folder, which is also read.
"""

import hashlib
import logging
import posixpath
import re
import threading
import time
from collections.abc import Iterator
from fnmatch import fnmatchcase

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.streaming import StreamingQuery

from quayside.sources.file_trees import (
    FileTree,
    flat_map_records,
    repartition_for_file_io,
)
from quayside.sources.storage import Storage
from quayside.sources.tables import create_literal_df

POLL_SEC = 5

# Hidden files that are not data: writer and file manager metadata, and incomplete uploads.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(common_)?metadata|_(started|committed)_.*|\.DS_Store"
    r"|\.partial-.*|.*\.(crc|tmp|partial|inprogress|_COPYING_)"
)

log = logging.getLogger(__name__)


def stage_hidden_files(spark: SparkSession, path: str, staging: str) -> int:
    """Copy unstaged hidden data files from a folder, file or glob to `staging`, and return the
    number copied."""
    storage = Storage(spark)
    parent, pattern = posixpath.split(path.rstrip("/"))
    siblings = storage.files_matching(posixpath.join(parent, "[._]*"))
    hidden_paths = [
        file for file in siblings if fnmatchcase(posixpath.basename(file), pattern)
    ]
    hidden_paths += storage.files_matching(posixpath.join(path, "[._]*"))
    staged = set(storage.names(staging))
    pending = [
        (storage.uri(folder), name, _build_staged_name(folder, name))
        for folder, name in map(posixpath.split, hidden_paths)
        if not _METADATA_FILE_PATTERN.fullmatch(name)
        and _build_staged_name(folder, name) not in staged
    ]
    if pending:
        staging_tree = FileTree(storage.uri(staging))

        def copy_file(row: dict) -> Iterator[dict]:
            FileTree(row["folder"]).copy_to(row["name"], staging_tree, row["copy"])
            yield from ()

        files_df = create_literal_df(
            spark, pending, dict.fromkeys(["folder", "name", "copy"], "string")
        )
        flat_map_records(
            repartition_for_file_io(files_df, "copy", len(pending)),
            copy_file,
            {"copy": "string"},
        ).collect()
    return len(pending)


def stage_while_active(
    spark: SparkSession, path: str, staging: str, query: StreamingQuery
) -> None:
    """Stage new hidden files in a background thread while the streaming query is active."""

    def poll() -> None:
        while query.isActive:
            try:
                stage_hidden_files(spark, path, staging)
            except Exception:
                log.exception("The hidden files in %s will be tried again", path)
            time.sleep(POLL_SEC)

    threading.Thread(target=poll, daemon=True).start()


def restore_original_name(staged_path: Column | str) -> Column:
    """Rewrite a staged path so that it ends in the original file name and remains unique."""
    return regexp_replace(staged_path, r"/(\p{XDigit}{16})-([^/]*)\z", "/$1/$2")


def _build_staged_name(folder: str, name: str) -> str:
    return f"{hashlib.sha256(folder.encode()).hexdigest()[:16]}-{name}"
