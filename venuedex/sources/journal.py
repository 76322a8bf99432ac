"""A commit log of versioned, write-once folders. A folder is committed only once it contains a success marker."""

import json
import uuid
from collections.abc import Collection
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from venuedex.sources.files import HadoopPath, ManagedFolder

SUCCESS_MARKER = "_SUCCESS"

_METADATA_FILE = "_note.json"

# Folders created by this application, keyed by commit log path and folder name. Vacuum only deletes from these.
_created_folders: dict[str, dict[str, ManagedFolder]] = {}


class CommitLog:
    """A log of commit folders named ``<version>-<kind>-<suffix>`` under a path. Assumes a single writer.

    Each commit's metadata (``note``) is a small JSON object. Its ``live`` key lists the folders and files, from this
    and earlier commits, that make up the commit's snapshot.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def committed(self) -> list[str]:
        """Return the names of the committed folders, oldest first."""
        return HadoopPath(self.spark, self.path).subfolders_holding(SUCCESS_MARKER)

    def next_number(self) -> int:
        return max(
            (int(name.split("-")[0]) + 1 for name in self.committed()), default=0
        )

    def latest_note(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if there is none."""
        metadata_files = [
            self.location(f"{name}/{_METADATA_FILE}") for name in self.committed()[-1:]
        ]
        return (
            json.loads(metadata_files[0].read_text())
            if metadata_files and metadata_files[0].exists()
            else {}
        )

    def location(self, entry: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{entry}")

    def begin(self, kind: str, version: int | None = None, suffix: str = "") -> str:
        """Create a commit folder and return its name. Folders left by an interrupted job remain uncommitted."""
        name = f"{self.next_number() if version is None else version:08d}-{kind}-{uuid.uuid4().hex[:8]}{suffix}"
        _created_folders.setdefault(self.path, {})[name] = ManagedFolder(
            self.spark, f"{self.path}/{name}"
        )
        return name

    def commit(self, name: str, **note) -> None:
        self.location(f"{name}/{_METADATA_FILE}").write_text(json.dumps(note))
        self.location(f"{name}/{SUCCESS_MARKER}").touch()

    def superseded(self) -> list[str]:
        """Return the folders and files of earlier commits that the latest commit no longer lists as live."""
        earlier_commits = self.committed()[:-1]
        metadata = self.latest_note()
        live = set(metadata.get("live", earlier_commits))
        referenced_commits = {entry.split("/")[0] for entry in live}
        superseded = []
        for name in earlier_commits:
            if name not in referenced_commits:
                superseded.append(name)
            elif name not in live:
                files = (f"{name}/{file.name}" for file in self.location(name).files())
                superseded += [file for file in files if not _is_under_any(file, live)]
        return superseded

    def vacuum(self, superseded: Collection[str] | None = None) -> list[str]:
        """Delete superseded paths written by this application. Must not run while a reader uses an older snapshot.

        Returns the superseded paths written by earlier applications, which are left to the storage retention policy.
        """
        superseded = set(self.superseded() if superseded is None else superseded)
        affected = {entry.split("/")[0] for entry in superseded}
        owned = _created_folders.get(self.path, {})
        skipped_paths = sorted(
            f"{self.path}/{entry}"
            for entry in superseded
            if entry.split("/")[0] not in owned
        )
        for name in [name for name in owned if name in affected]:
            if name in superseded:
                owned.pop(name).remove()
            else:
                owned[name].remove_files(
                    lambda file, name=name: f"{name}/{file}" in superseded
                )
        return skipped_paths


def _is_under_any(file: str, entries: Collection[str]) -> bool:
    return file in entries or any(
        str(folder) in entries for folder in PurePosixPath(file).parents
    )
