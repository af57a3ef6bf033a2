"""Tests for transferring and archiving drop folders, verified against the file system."""

import hashlib
import os
from pathlib import Path

import pytest
from pyspark import TaskContext

from quayside.plans.folder_ship import Shipper
from quayside.sources.file_trees import FileTree, repartition_for_file_io
from tests.support import assert_same_rows, at

ARCHIVE_DIR = "archive/2025-03-30"
FIXED_TIME = at(3723.5)  # 01:02:03


def create_files(root: Path, *paths: str) -> None:
    """Create files under `root`, each containing its own relative path."""
    for path in paths:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(path.encode())
        os.utime(root / path, (FIXED_TIME.timestamp(),) * 2)


def read_files(root: Path) -> dict[str, str]:
    file_paths = (path for path in root.rglob("*") if path.is_file())
    return {
        str(path.relative_to(root)): path.read_bytes().decode() for path in file_paths
    }


@pytest.fixture
def source(tmp_path) -> Path:
    return tmp_path / "drop 100% ü"


@pytest.fixture
def store(tmp_path) -> Path:
    return tmp_path / "store"


def test_transfers_only_top_level_files_in_ready_folders(spark, source, store):
    names = [".hidden", "_x", "a.tar.gz", "ü [1]: 5%.csv"]
    skipped = [
        "ready/sub/a",
        "cased/Complete.txt",
        "cased/a",
        "dir/complete.txt/a",
        "dir/a",
    ]
    skipped += ["lone/complete.txt", "complete.txt"]
    create_files(
        source, *(f"ready/{name}" for name in [*names, "complete.txt"]), *skipped
    )
    result = Shipper(
        spark, str(source), str(store), prefix="in/today"
    ).ship_subfolders()

    assert read_files(store) == {
        f"ready/in/today/{name}": f"ready/{name}" for name in names
    }
    archived = {
        f"ready/{ARCHIVE_DIR}/{name}": f"ready/{name}"
        for name in [*names, "complete.txt"]
    }
    assert read_files(source) == archived | {path: path for path in skipped}
    assert_same_rows(
        result.folders,
        [("ready", "SUCCESS", 4, 0, False), ("lone", "EMPTY", 0, 0, True)],
    )
    for file in result.files.collect():
        content = file.file_path.encode()
        assert (file.size_bytes, file.sha256) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )


def test_archived_files_are_never_overwritten(spark, source, store):
    already_archived = [
        f"{ARCHIVE_DIR}/{name}" for name in ("a.csv", "b.csv", "b_010203.csv", "c.csv")
    ]
    create_files(
        source,
        "a.csv",
        "b.csv",
        "c.csv",
        "c_010203.csv",
        "complete.txt",
        *already_archived,
    )
    before = read_files(source)
    Shipper(spark, str(source), str(store)).ship()
    after = read_files(source)
    assert sorted(after.values()) == sorted(before.values())
    assert all(path.startswith(ARCHIVE_DIR) for path in after)
    assert all(after[path] == path for path in already_archived)
    renamed = {
        "a_010203": "a",
        "b_010203_2": "b",
        "c_010203": "c",
        "c_010203_010203": "c_010203",
    }
    assert all(
        after[f"{ARCHIVE_DIR}/{new}.csv"] == f"{old}.csv"
        for new, old in renamed.items()
    )


def test_failed_copy_keeps_marker_and_next_run_retries_only_failed_file(
    spark, source, store
):
    class PermissionDeniedStore(FileTree):
        def write(self, path, chunks):
            if path.endswith("b"):
                raise PermissionError("made-up refusal")
            super().write(path, chunks)

    create_files(source, "a", "b", "complete.txt")
    first_result = Shipper(
        spark, str(source), PermissionDeniedStore(store.as_uri()), announce=True
    ).ship()
    assert_same_rows(
        first_result.files.select("file_path", "error"),
        [("a", None), ("b", "PermissionError('made-up refusal')")],
    )
    assert sorted(read_files(source)) == [f"{ARCHIVE_DIR}/a", "b", "complete.txt"]
    assert sorted(read_files(store)) == ["landing/a"]

    retry_result = Shipper(spark, str(source), str(store), announce=True).ship()
    assert_same_rows(
        retry_result.files.select("file_path", "status"), [("b", "SUCCESS")]
    )
    assert read_files(store) == {
        "landing/a": "a",
        "landing/b": "b",
        "landing/complete.txt": "",
    }
    assert not (source / "complete.txt").exists()


def test_task_retry_during_copy_is_idempotent(spark, source, store):
    class FlakyStore(FileTree):
        writes = 0

        def write(self, path, chunks):
            self.writes += 1
            if self.writes == 3 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made-up loss of the task")
            super().write(path, chunks)

    names = [
        f"till_{number}" for number in range(20 * spark.sparkContext.defaultParallelism)
    ]
    create_files(source, *names, "complete.txt")
    result = Shipper(spark, str(source), FlakyStore(store.as_uri())).ship()
    assert_same_rows(
        result.files.select("archive_path", "size_bytes"),
        [(f"{ARCHIVE_DIR}/{name}", len(name)) for name in names],
    )
    assert read_files(store) == {f"landing/{name}": name for name in names}


def test_marker_updated_during_run_is_kept_for_next_run(spark, source, store):
    marker = source / "complete.txt"

    class MarkerUpdatingStore(FileTree):
        def write(self, path, chunks):
            marker.touch()
            super().write(path, chunks)

    create_files(source, "a", "complete.txt")
    result = Shipper(spark, str(source), MarkerUpdatingStore(store.as_uri())).ship()
    assert_same_rows(result.folders, [("", "SUCCESS", 1, 0, True)])


def test_multipart_file_replaces_destination_and_archives_all_parts(
    spark, source, store
):
    parts = [f"big/part-{number}" for number in range(5)]
    create_files(
        source, *parts, "other/part-0", "complete.txt", f"{ARCHIVE_DIR}/big/part-0"
    )
    create_files(store, "landing/big/part-0", "landing/big/never loaded")
    result = Shipper(spark, str(source), str(store), in_parts=["big"]).ship()

    assert_same_rows(
        result.files.select("file_path", "archive_path", "size_bytes"),
        [("big", f"{ARCHIVE_DIR}/big_010203", sum(map(len, parts)))],
    )
    assert read_files(store / "landing") == {part: part for part in parts}
    assert list(read_files(store / "_superseded").values()) == [
        "landing/big/never loaded"
    ]
    assert sorted(read_files(source / ARCHIVE_DIR / "big_010203").values()) == parts
    assert sorted(os.listdir(source)) == ["archive", "other"]


def test_one_failed_part_fails_entire_multipart_file(spark, source, store):
    create_files(source, "big/part-0", "big/part-1", "complete.txt")
    create_files(store, "landing/big/part-1/in the way")
    result = Shipper(spark, str(source), str(store), in_parts=["big"]).ship()
    assert_same_rows(result.folders, [("", "FAILED", 0, 1, True)])
    assert sorted(read_files(source)) == ["big/part-0", "big/part-1", "complete.txt"]


def test_task_retry_during_archiving_does_not_move_files_twice(spark, source, store):
    class FlakyStore(FileTree):
        listings = 0

        def file_names(self, folder):
            self.listings += 1
            if self.listings == 3 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made-up loss of the task")
            return super().file_names(folder)

    names = [
        f"till_{number}" for number in range(10 * spark.sparkContext.defaultParallelism)
    ]
    create_files(source, *(f"{name}/part" for name in names), "complete.txt")
    result = Shipper(
        spark, str(source), FlakyStore(store.as_uri()), in_parts=names
    ).ship()
    assert_same_rows(result.folders, [("", "SUCCESS", len(names), 0, False)])
    assert sorted(os.listdir(source / ARCHIVE_DIR)) == sorted([*names, "complete.txt"])


def test_file_modified_after_copy_is_not_archived(spark, source, store):
    source_file = source / "a"

    class SourceModifyingStore(FileTree):
        def write(self, path, chunks):
            super().write(path, chunks)
            source_file.write_text("b")

    create_files(source, "a", "complete.txt")
    (file,) = (
        Shipper(spark, str(source), SourceModifyingStore(store.as_uri()))
        .ship()
        .files.collect()
    )
    assert (
        file.status == "FAILED" and "changed while it was being shipped" in file.error
    )
    assert sorted(read_files(source)) == ["a", "complete.txt"]


@pytest.mark.parametrize(
    "files, gibibytes, tasks",
    [(0, 0, 1), (3, 900, 6), (5000, 900, 900), (10**7, 1, 1000)],
)
def test_partition_count_scales_with_file_count_and_size(
    spark, files, gibibytes, tasks
):
    repartitioned_df = repartition_for_file_io(
        spark.range(1), "id", files, gibibytes * 1024**3
    )
    assert repartitioned_df.rdd.getNumPartitions() == tasks
