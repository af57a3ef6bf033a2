"""Resumable archiving of a loaded batch from a bucket's landing folder to its dated archive."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import PurePosixPath
from typing import NamedTuple

from quayside.conventions import ARCHIVE, BATCH_FILES, LANDING
from quayside.sources.bucket_storage import BucketStorage
from quayside.sources.storage import Storage


class Move(NamedTuple):
    """A planned file move. `stamp` identifies the source version at planning time."""

    source: str
    destination: str
    stamp: str | None


class LandingArchive:
    """Archives a bucket's batches, journaling each run's moves in `_runs/` before executing them.

    The marker moves last: while it is in the landing folder, an event can resume the run.
    """

    def __init__(self, storage: Storage | BucketStorage, bucket: str):
        self._storage = storage
        self._bucket = bucket
        self._journal = f"{bucket}/_runs"

    def plan(self, run_id: str, started_at: datetime) -> list[Move]:
        """Plan the landed batch's moves. Files of later batches that day get a time suffix."""
        archive_folder = f"{self._bucket}/{ARCHIVE}/{started_at:%Y-%m-%d}"
        existing_names = set(self._storage.names(archive_folder))
        tag = next(
            tag
            for tag in ("", f"_{started_at:%H%M%S}", f"_{started_at:%H%M%S}_{run_id}")
            if existing_names.isdisjoint(
                _add_tag_to_name(name, tag) for name in BATCH_FILES
            )
        )
        source_paths = {
            name: f"{self._bucket}/{LANDING}/{name}" for name in BATCH_FILES
        }
        return [
            Move(
                source,
                f"{archive_folder}/{_add_tag_to_name(name, tag)}",
                self._storage.stamp(source),
            )
            for name, source in source_paths.items()
        ]

    def carry_out(self, run_id: str, moves: list[Move]) -> None:
        """Write the moves of a successfully loaded run to the journal, then execute them."""
        self._storage.publish_text(f"{self._journal}/{run_id}.open", json.dumps(moves))
        self._finish(run_id, moves)

    def finish_open_runs(self) -> bool:
        """Complete the pending moves of interrupted runs and return whether any runs were found."""
        journal_files = [
            name
            for name in self._storage.names(self._journal)
            if name.endswith(".open")
        ]
        for name in journal_files:
            moves = json.loads(self._storage.read_text(f"{self._journal}/{name}"))
            self._finish(name.removesuffix(".open"), [Move(*move) for move in moves])
        return bool(journal_files)

    def is_finished(self, run_id: str) -> bool:
        """Return whether a run has completed all of its moves."""
        return self._storage.exists(f"{self._journal}/done/{run_id}.json")

    def _finish(self, run_id: str, moves: list[Move]) -> None:
        """Execute the moves, skipping files written since planning, as they belong to the next batch."""
        *extract_moves, marker_move = moves
        for move in extract_moves:
            if self._is_unchanged(move):
                self._make(move)
        next_batch_landed = any(
            self._storage.exists(move.source) for move in extract_moves
        )
        if self._is_unchanged(marker_move) or not next_batch_landed:
            self._make(marker_move)
        self._storage.move(
            f"{self._journal}/{run_id}.open", f"{self._journal}/done/{run_id}.json"
        )

    def _is_unchanged(self, move: Move) -> bool:
        return self._storage.stamp(move.source) == move.stamp

    def _make(self, move: Move) -> None:
        if not self._storage.exists(move.destination):
            self._storage.move(move.source, move.destination)


def _add_tag_to_name(name: str, tag: str) -> str:
    path = PurePosixPath(name)
    return path.with_stem(path.stem + tag).name
