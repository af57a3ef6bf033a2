"""Upload drop folders to an object store, distributing listing and copying across executors.

A folder is ready when it has a top-level `complete.txt` marker, whose modification time (UTC) is
used as the run timestamp. Every other top-level file is copied to the store and then moved to the
folder's own `archive/<yyyy-MM-dd>/`. The marker is archived once all files have succeeded. After a
failure, or if there was nothing to upload, it stays so the next run processes any remaining files.
"""

from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    bround,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    nullif,
    struct,
    when,
)

from quayside.conventions import FAILED, LANDING, MARKER_FILE, SUCCESS
from quayside.errors import UploadFailedError
from quayside.operators.reuse import materialize, materialize_with_metrics
from quayside.schemas import Schema
from quayside.sources import drop_folders
from quayside.sources.file_trees import (
    FileTree,
    flat_map_records,
    repartition_for_file_io,
)
from quayside.sources.storage import Storage

SHIPPED_FILE_SCHEMA: Schema = {
    "folder": "string",
    "clock": "timestamp",
    "file_path": "string",
    "status": "string",
    "blob_name": "string",
    "archive_path": "string",
    "size_bytes": "bigint",
    "sha256": "string",
    "copy_sec": "double",
    "error": "string",
}
SHIPPED_FOLDER_SCHEMA: Schema = {
    "folder": "string",
    "status": "string",
    "shipped": "bigint",
    "failed": "bigint",
    "marker_kept": "boolean",
}

_FILE_KEY_SCHEMA: Schema = {"folder": "string", "name": "string"}
_LISTED_FILE_SCHEMA: Schema = _FILE_KEY_SCHEMA | {
    "part": "string",
    "size_bytes": "bigint",
    "modified_ns": "bigint",
    "clock": "timestamp",
    "archive_path": "string",
}
_COPY_RESULT_SCHEMA: Schema = _FILE_KEY_SCHEMA | {
    name: SHIPPED_FILE_SCHEMA[name]
    for name in ("size_bytes", "sha256", "copy_sec", "error")
}


class Shipment(NamedTuple):
    """Upload results per file (`SHIPPED_FILE_SCHEMA`) and ready folder (`SHIPPED_FOLDER_SCHEMA`)."""

    files: DataFrame
    folders: DataFrame

    def raise_on_failure(self) -> None:
        """Raise `UploadFailedError` if any file failed to upload."""
        if failed_row := self.files.filter("error IS NOT NULL").first():
            raise UploadFailedError(f"{failed_row.file_path}: {failed_row.error}")


class Shipper:
    """Uploads ready drop folders from `source` to `store`, under `prefix`.

    With `announce`, a new marker is written alongside a folder's files once all are uploaded.
    Subfolders are skipped unless listed in `in_parts`. A listed subfolder is treated as one file
    too large for a single task: its parts are copied in parallel, and it is archived as a whole.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        store: str | FileTree,
        prefix: str = LANDING,
        announce: bool = False,
        in_parts: Collection[str] = (),
    ):
        storage = Storage(spark)
        self._source = FileTree(storage.uri(source))
        self._store = FileTree(storage.uri(store)) if isinstance(store, str) else store
        self._root = spark.range(1, numPartitions=1).selectExpr("'' AS folder")
        self._prefix = lit(prefix.strip("/") or None)
        self._announce = announce
        self._in_parts = frozenset(in_parts)

    def ship(self) -> Shipment:
        """Upload the `source` folder itself, if it is ready, to `<store>/<prefix>/`."""
        return self._ship(self._root)

    def ship_subfolders(self) -> Shipment:
        """Upload each ready folder directly under `source` to `<store>/<folder>/<prefix>/`."""
        list_subfolders = partial(drop_folders.list_subfolders, self._source)
        folders_df, metrics = materialize_with_metrics(
            flat_map_records(self._root, list_subfolders, {"folder": "string"}),
            folders=count("*"),
        )
        return self._ship(
            repartition_for_file_io(folders_df, "folder", metrics["folders"])
        )

    def _ship(self, folders_df: DataFrame) -> Shipment:
        # Materialize each step before the next modifies any files, so a retried task never lists a
        # partially uploaded folder and reading the results later triggers no recomputation.
        list_files = partial(drop_folders.list_if_ready, self._source, self._in_parts)
        listing_df, metrics = materialize_with_metrics(
            flat_map_records(folders_df, list_files, _LISTED_FILE_SCHEMA),
            folders=count_if(col("name") == MARKER_FILE),
            files=count("*"),
            size_bytes=coalesce(F.sum("size_bytes"), lit(0)),
        )
        copy_results_df = materialize(
            self._copy(listing_df, metrics["files"], metrics["size_bytes"])
        )
        files_df = materialize(
            self._archive(listing_df, copy_results_df, metrics["files"])
        )
        folder_results_df = materialize(
            self._close_batches(files_df, metrics["folders"])
        )
        return Shipment(
            files_df.filter("NOT is_marker").select(*SHIPPED_FILE_SCHEMA),
            folder_results_df,
        )

    def _copy(
        self, listing_df: DataFrame, file_count: int, size_bytes: int
    ) -> DataFrame:
        files_df = listing_df.filter(col("name") != MARKER_FILE)
        files_df = files_df.withColumns(self._paths("name", "part"))
        copy_file = partial(drop_folders.copy_to_store, self._source, self._store)
        return flat_map_records(
            repartition_for_file_io(files_df, "file_path", file_count, size_bytes),
            copy_file,
            _COPY_RESULT_SCHEMA,
        )

    def _archive(
        self, listing_df: DataFrame, copy_results_df: DataFrame, file_count: int
    ) -> DataFrame:
        copy_summary_df = copy_results_df.groupBy(*_FILE_KEY_SCHEMA).agg(
            F.sum("size_bytes").alias("size_bytes"),
            F.min("sha256").alias("sha256"),
            bround(F.sum("copy_sec"), 2).alias("copy_sec"),
            F.min("error").alias("error"),
        )
        files_df = (
            listing_df.groupBy(*_FILE_KEY_SCHEMA, "clock", "archive_path")
            .agg(
                F.max("modified_ns").alias("modified_ns"),
                bool_or(col("part").isNotNull()).alias("is_in_parts"),
            )
            .join(copy_summary_df, [*_FILE_KEY_SCHEMA], "left")
            .withColumns(
                self._paths("name") | {"is_marker": col("name") == MARKER_FILE}
            )
        )
        archive_file = partial(
            drop_folders.archive_if_copied, self._source, self._store
        )
        result_schema = SHIPPED_FILE_SCHEMA | {"is_marker": "boolean"}
        return flat_map_records(
            repartition_for_file_io(files_df, "file_path", file_count),
            archive_file,
            result_schema,
        )

    def _close_batches(self, files_df: DataFrame, folder_count: int) -> DataFrame:
        marker = struct("file_path", "blob_name", "archive_path", "clock")
        batches_df = files_df.groupBy("folder").agg(
            count_if(col("status") == SUCCESS).alias("shipped"),
            count_if(col("status") == FAILED).alias("failed"),
            F.max(when(col("is_marker"), marker)).alias("marker"),
        )
        marker_store = self._store if self._announce else None
        close_batch = partial(drop_folders.close_batch, self._source, marker_store)
        return flat_map_records(
            repartition_for_file_io(batches_df, "marker", folder_count),
            close_batch,
            SHIPPED_FOLDER_SCHEMA,
        )

    def _paths(self, *segments: str) -> dict[str, Column]:
        return {
            "file_path": _build_folder_path(*segments),
            "blob_name": _build_folder_path(self._prefix, *segments),
        }


def _build_folder_path(*segments: Column | str) -> Column:
    return concat_ws("/", nullif("folder", lit("")), *segments)
