"""Commit protocol that atomically adds a batch's Parquet directory to a table.

Overwriting Parquet in place exposes partial writes to readers and leaves them behind after a crash.
Instead, each batch is staged in a new directory, given a marker and renamed to its commit number.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from freshet.paths import HadoopPath
from freshet.sinks.spec import TableSpec

COMMIT_COLUMN = "commit_no"

_COMMIT_FILE = "_commit.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. Tables support only one writer at a time."""


@dataclass(frozen=True)
class Commit:
    """Metadata for the table snapshot produced by one batch.

    `cells` maps each partition directory to the first and last commits containing its rows; these
    differ only after appends. `applied` tracks each writer's last batch, and `notes` stores job
    state that is committed with the data. None of these grows with the number of batches.

    The files of an `unmerged` version still contain rows superseded by later upserts.
    """

    number: int
    committed_at: datetime
    operation: str
    spec: TableSpec
    cells: dict[str, list[int]] = field(default_factory=dict)
    applied: dict[str, list[int]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    unmerged: bool = False

    @classmethod
    def load(cls, table_path: HadoopPath, commit_number: int) -> Commit:
        metadata = get_commit_dir(table_path, commit_number).read_note(_COMMIT_FILE)
        if metadata is None:
            raise LookupError(f"no commit {commit_number} in {table_path}")
        metadata["committed_at"] = datetime.fromisoformat(metadata["committed_at"])
        metadata["spec"] = TableSpec.from_json(metadata["spec"])
        return cls(**metadata)

    def publish(self, table_path: HadoopPath, staging_dir: HadoopPath) -> None:
        """Write the commit marker and atomically rename `staging_dir` to the commit directory."""
        serialized = {
            "committed_at": self.committed_at.isoformat(),
            "spec": self.spec.to_json(),
        }
        staging_dir.write_note(_COMMIT_FILE, vars(self) | serialized)
        try:
            staging_dir.move_to(get_commit_dir(table_path, self.number))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{error} was committed by another writer"
            ) from error


def get_commit_dir(table_path: HadoopPath, commit_number: int | str) -> HadoopPath:
    return table_path / f"{COMMIT_COLUMN}={commit_number}"


def find_latest_commit_number(table_path: HadoopPath, last_known: int = -1) -> int:
    """Return the latest commit number, or -1, using exponential search to avoid a full listing."""
    step = 1
    while step:
        if get_commit_dir(table_path, last_known + step).exists():
            last_known, step = last_known + step, step * 2
        else:
            step //= 2
    return last_known
