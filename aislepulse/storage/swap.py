"""Crash-safe commit protocol for replacing a table's files without losing or duplicating rows.

Spark's built-in overwrite deletes a partition, including any concurrent streaming appends, before
the new files are in place. Here Spark writes to a hidden staging directory first. A manifest then
lists the files to add and remove, and the new files are moved in before the old ones are moved out.
Any job that finds a pending manifest can complete the interrupted commit. Manifests have unique
names, so writers never contend for one, and no step requires an atomic rename.

A replaced file is deleted only if the same `FileSwap` instance wrote it. All others are archived
under `REPLACED`.
"""

import json
import uuid
from collections.abc import Callable, Collection
from typing import NamedTuple

from aislepulse.folder import HadoopDirectory

# Spark, Hive and most other readers ignore directories whose names start with an underscore.
REPLACED = "_replaced"
_STAGED = "_swaps/staged"
_PENDING = "_swaps/pending"
_DONE = "_swaps/done"


class Batch(NamedTuple):
    """Idempotency key for a write. After a crash, a writer may retry only its latest batch."""

    writer: str
    number: int

    def __str__(self) -> str:
        return f"{self.writer}-{self.number}"


class ConflictError(RuntimeError):
    """A concurrent job replaced the same files first. The table is intact; retry the job."""


class FileSwap:
    """Adds and replaces data files under a root directory. File names are relative to the root."""

    def __init__(self, root: HadoopDirectory, data_pattern: str):
        self.root = root
        self._data_pattern = data_pattern
        self._own_writes: set[str] = set()
        self._own_batches: dict[str, Batch] = {}

    def swap(
        self,
        write: Callable[[str], None],
        old_files: Collection[str],
        batch: Batch | None = None,
    ) -> list[str]:
        """Replace `old_files` with the files that `write(path)` creates, and return their names."""
        write_id = uuid.uuid4().hex
        staging_dir = f"{_STAGED}/{write_id}"
        write(self.root.child(staging_dir))
        staged = [
            entry.name
            for entry in self.root.glob(f"{staging_dir}/{self._data_pattern}")
        ]
        renames = {
            name: _build_committed_name(name.removeprefix(f"{staging_dir}/"), write_id)
            for name in staged
        }
        if not all(map(self.root.exists, old_files)):
            self.root.remove_own(staging_dir)
            raise ConflictError(f"{self.root.path} was rewritten by another job")

        commit_id = str(batch or write_id)
        manifest = {"new": renames, "old": list(old_files)}
        self.root.put_if_absent(f"{_PENDING}/{commit_id}", json.dumps(manifest))
        self._own_writes.add(write_id)
        self._finish(commit_id, manifest)
        self.root.remove_own(staging_dir)
        # Only the manifest of a writer's latest batch is needed to detect a retry.
        if obsolete := self._own_batches.get(batch.writer) if batch else commit_id:
            self.root.remove_own(f"{_DONE}/{obsolete}")
        if batch:
            self._own_batches[batch.writer] = batch
        return list(renames.values())

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether the batch is committed, first completing its commit if it is pending."""
        if batch and self.root.exists(f"{_PENDING}/{batch}"):
            self._finish(str(batch), self._pending()[str(batch)])
        return batch is not None and self.root.exists(f"{_DONE}/{batch}")

    def finish_replacements(self) -> None:
        """Complete any file replacements left pending by an interrupted job."""
        for commit_id, manifest in self._pending().items():
            if manifest["old"]:
                self._finish(commit_id, manifest)

    def surplus(self) -> tuple[str, ...]:
        """Return the files that readers must exclude to avoid duplicate rows from pending commits.

        Readers use the old files until all new files are in place, and the new files after that.
        """
        excluded = []
        for manifest in (
            manifest for manifest in self._pending().values() if manifest["old"]
        ):
            is_complete = not any(map(self.root.exists, manifest["new"]))
            excluded += manifest["old"] if is_complete else manifest["new"].values()
        return tuple(excluded)

    def _pending(self) -> dict[str, dict]:
        names = (
            entry.name.rpartition("/")[2]
            for entry in self.root.glob(f"{_PENDING}/[^.]*")
        )
        contents = {
            name: self.root.read_text_if_present(f"{_PENDING}/{name}") for name in names
        }
        return {name: json.loads(text) for name, text in contents.items() if text}

    def _finish(self, commit_id: str, manifest: dict) -> None:
        for staged_file, committed_file in manifest["new"].items():
            self.root.move_if_present(staged_file, committed_file)
        for old_file in manifest["old"]:
            if write_of(old_file) in self._own_writes:
                self.root.remove_own(old_file)
            else:
                self.root.move_if_present(
                    old_file, f"{REPLACED}/{commit_id}/{old_file}.replaced"
                )
        self.root.move_if_present(f"{_PENDING}/{commit_id}", f"{_DONE}/{commit_id}")


def write_of(file: str) -> str:
    """Return the write ID, the file name prefix shared by all files from one write."""
    return file.rpartition("/")[2].partition("-")[0]


def _build_committed_name(staged_file: str, write_id: str) -> str:
    partition_dir, sep, file_name = staged_file.rpartition("/")
    return f"{partition_dir}{sep}{write_id}-{file_name}"
