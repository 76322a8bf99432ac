"""A log-structured Parquet table with atomic commits, so an interrupted job never exposes a partial write."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from venuedex.schemas import create_empty_df
from venuedex.sources.journal import CommitLog
from venuedex.sources.key_index import (
    INDEX_COLUMNS,
    KeyLookup,
    compute_bucket_count,
    create_index_writer,
)

# Each commit slows down reads, so this many commits at one level are compacted into one at the next level.
FOLD_AFTER = 10
# Lookups scan commits up to this size until they are compacted. Larger ones are indexed on the next append.
INDEX_FROM_BYTES = 8 << 20

_BEFORE_ALL_WRITES = -1

MergeFn = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


class _Commit(NamedTuple):
    """A folder covering commits ``first`` through ``number``. Nonzero ``buckets`` marks it as a key index."""

    number: int
    level: int
    first: int
    buckets: int
    folder: str

    @classmethod
    def named(cls, folder: str) -> _Commit:
        number, kind, suffix = folder.split("-")
        level_and_first = {"added": (0, number), "snapshot": (0, _BEFORE_ALL_WRITES)}
        buckets = suffix.partition("_")[2] or 0
        return cls(
            *map(
                int,
                [number, *(level_and_first.get(kind) or kind.split("_")[1:]), buckets],
            ),
            folder,
        )

    @property
    def is_snapshot(self) -> bool:
        return self.first == _BEFORE_ALL_WRITES


class SnapshotTable:
    """A table stored as a log of Parquet commits, each either an append or a full snapshot.

    A commit becomes visible once Spark writes its success marker, so readers never see a partial write. Only one job
    may write at a time.

    ``initial`` defines the schema and the contents before the first commit. ``merge`` reduces rows to one per key
    and must be safe to apply to any subset first; with it, ``add`` is an upsert. Compaction combines only recent
    commits of similar size, so write amplification is logarithmic. With ``keys``, all but the last few small commits
    are indexed, and a lookup reads about one page per key from each index.
    """

    def __init__(
        self,
        path: str,
        initial: DataFrame,
        merge: MergeFn | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        self.path = path
        self._spark = initial.sparkSession
        self._journal = CommitLog(self._spark, path)
        self._initial = initial
        self._merge = merge or (lambda rows: rows)
        self._keys = keys

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFn | None = None,
        keys: Sequence[str] = (),
    ) -> SnapshotTable:
        """Create a table with no initial rows."""
        return cls(path, create_empty_df(spark, schema), merge, keys)

    def was_written(self) -> bool:
        return bool(_list_commits(self._journal))

    def has_index(self) -> bool:
        return any(
            commit.buckets for commit in _get_live_commits(_list_commits(self._journal))
        )

    def next_number(self) -> int:
        return self._journal.next_number()

    def read(self, touched_by: DataFrame | KeyLookup | None = None) -> DataFrame:
        """Return the current contents of the table. Later commits do not affect the result.

        With ``touched_by``, read only the keys it contains, plus a few false positives. See ``KeyLookup``.
        """
        live_commits = _get_live_commits(_list_commits(self._journal))
        lookup = touched_by
        if isinstance(touched_by, DataFrame):
            lookup = KeyLookup(
                touched_by,
                self._keys,
                for_index=any(commit.buckets for commit in live_commits),
            )
        initial = (
            [] if live_commits and live_commits[0].is_snapshot else [self._initial]
        )
        rows = reduce(DataFrame.union, [*initial, *self._scans(live_commits, lookup)])
        rows = lookup.narrow(rows) if lookup else rows
        return (
            self._merge(rows)
            if live_commits and not live_commits[-1].is_snapshot
            else rows
        )

    def added_by(self, batch_id: int | None) -> DataFrame | None:
        """Return the rows added by a batch, or None if not found. The latest batch is available even after a vacuum."""
        batch_commits = [
            commit
            for commit in _list_commits(self._journal)
            if commit.first == commit.number == batch_id
        ]
        return self._scans(batch_commits[:1])[0] if batch_commits else None

    def add(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append or upsert rows and return them as stored. Idempotent for a given ``batch_id``."""
        if (existing_df := self.added_by(batch_id)) is not None:
            return existing_df
        new_commit = self._write(rows, "added", batch_id)
        live_commits = self._fold(_get_live_commits(_list_commits(self._journal)))
        for commit in filter(self._needs_index, live_commits[:-1]):
            self._index(commit)
        return self._scans([new_commit])[0]

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with these rows and return them as stored."""
        snapshot = self._write(rows, "snapshot")
        return self._scans(
            [self._index(snapshot) if self._needs_index(snapshot) else snapshot]
        )[0]

    def superseded_folders(self) -> list[str]:
        """Return the folders that can be deleted once no reader is using them."""
        return [
            f"{self.path}/{name}" for name in find_superseded_commits(self._journal)
        ]

    def vacuum(self) -> list[str]:
        """Delete commits superseded by compaction, indexing or an overwrite. See ``CommitLog.vacuum``."""
        return self._journal.vacuum(find_superseded_commits(self._journal))

    def _fold(self, live: list[_Commit]) -> list[_Commit]:
        level = live[-1].level
        to_compact = list(
            takewhile(
                lambda commit: commit.level == level and not commit.is_snapshot,
                reversed(live),
            )
        )[::-1]
        if len(to_compact) < FOLD_AFTER:
            return live
        rows = self._merge(reduce(DataFrame.union, self._scans(to_compact)))
        buckets = compute_bucket_count(self._size(to_compact)) if self._keys else 0
        compacted = self._write(
            rows,
            f"fold_{level + 1}_{to_compact[0].first}",
            to_compact[-1].number,
            buckets,
        )
        return self._fold([*live[: -len(to_compact)], compacted])

    def _needs_index(self, commit: _Commit) -> bool:
        return (
            bool(self._keys)
            and not commit.buckets
            and self._size([commit]) > INDEX_FROM_BYTES
        )

    def _index(self, plain: _Commit) -> _Commit:
        kind = "snapshot" if plain.is_snapshot else "added"
        return self._write(
            self._scans([plain])[0],
            kind,
            plain.number,
            compute_bucket_count(self._size([plain])),
        )

    def _size(self, commits: Sequence[_Commit]) -> int:
        return sum(self._journal.location(commit.folder).size() for commit in commits)

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        commit_number: int | None = None,
        buckets: int = 0,
    ) -> _Commit:
        commit_name = self._journal.begin(
            kind, commit_number, f"_{buckets}" if buckets else ""
        )
        rows = rows.selectExpr(*self._initial.columns)
        writer = (
            create_index_writer(rows, self._keys, buckets) if buckets else rows.write
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("append").parquet(f"{self.path}/{commit_name}")
        _log.info("Stored %s/%s", self.path, commit_name)
        return _Commit.named(commit_name)

    def _scans(
        self, commits: Sequence[_Commit], lookup: KeyLookup | None = None
    ) -> list[DataFrame]:
        """Return one scan covering all unindexed commits, plus one scan per indexed commit."""
        schema = self._initial.schema
        unindexed_paths = [
            f"{self.path}/{commit.folder}" for commit in commits if not commit.buckets
        ]
        scans = (
            [self._spark.read.schema(schema).parquet(*unindexed_paths)]
            if unindexed_paths
            else []
        )
        for commit in commits:
            if commit.buckets:
                reader = self._spark.read.schema(f"{schema.toDDL()}, {INDEX_COLUMNS}")
                rows = reader.options(**lookup.read_options if lookup else {}).parquet(
                    f"{self.path}/{commit.folder}"
                )
                scans.append(
                    (lookup.skip(rows, commit.buckets) if lookup else rows).selectExpr(
                        *schema.names
                    )
                )
        return scans


def find_superseded_commits(commit_log: CommitLog) -> list[str]:
    """Return the commit folders a table no longer reads, except the latest batch's, which a restart may need."""
    commits = _list_commits(commit_log)
    live_commits = _get_live_commits(commits)
    return [
        commit.folder
        for commit in commits
        if commit not in live_commits and commit.first < live_commits[-1].number
    ]


def _list_commits(commit_log: CommitLog) -> list[_Commit]:
    return sorted(
        map(_Commit.named, commit_log.committed()),
        key=lambda c: (c.number, -c.first, c.buckets),
    )


def _get_live_commits(commits: list[_Commit]) -> list[_Commit]:
    live_commits = []
    for commit in reversed(commits):
        if not live_commits or commit.number < live_commits[0].first:
            live_commits.insert(0, commit)
    return live_commits
