"""A merge-on-read Parquet table with keyed inserts, updates and deletes. Write cost scales with the changed rows."""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuedex.operators import joins
from venuedex.operators.columns import aggregate_by
from venuedex.schemas import create_empty_df
from venuedex.session import run_concurrently
from venuedex.sources.journal import CommitLog
from venuedex.sources.scratch import materialize

# Compaction rewrites a file when its fraction of live rows falls below this threshold.
LEAST_LIVE_SHARE = 0.75
# When live files span more folders than this, the smaller half of the folders is compacted.
MAX_PARTS = 16
FILE_BYTES = 128 << 20

# Approximate overhead per broadcast entry, on top of two copies of the key.
_BROADCAST_ENTRY_BYTES = 96

_INSERTED, _UPDATED, _DELETED = _KINDS = ("inserted", "updated", "deleted")

# Maps each relative file path, ``<commit>/<kind>/<name>``, to its size in bytes.
_FileSizes = Mapping[str, int]

_log = logging.getLogger(__name__)


class MergeOnReadTable:
    """A table that applies committed changes to ``base`` at read time, without rewriting ``base``.

    A commit stores only its inserted and updated rows and the ``key`` of its deleted rows. An update or delete
    supersedes only earlier rows with the same key, even if the contents of ``base`` have changed since. Each commit
    lists the table's live files, which makes commits atomic and lets ``compact`` replace individual files.
    """

    def __init__(self, path: str, base: DataFrame, key: str) -> None:
        self.path = path
        self.journal = CommitLog(base.sparkSession, path)
        self.columns = base.columns
        self._spark = base.sparkSession
        self._base = base.selectExpr("*", "-1L AS _version")
        self._key = key
        self._broadcast_sizes: dict[frozenset[str], int] = {}
        self._last_settled: tuple[_FileSizes, DataFrame] = {}, self._base

    def read(self) -> DataFrame:
        """Return the current snapshot of the table. Later commits do not affect the result."""
        files = self._files()
        change_files = _filter_files_by_kind(files, _UPDATED, _DELETED)
        if change_files and not self._are_few(change_files):
            return self._settled(files).drop("_version")
        return self._current(self._with_base(files), files).drop("_version")

    def write(
        self,
        *,
        inserted: DataFrame | None = None,
        updated: DataFrame | None = None,
        deleted: DataFrame | None = None,
        **note,
    ) -> DataFrame:
        """Commit changes atomically and return the inserted rows.

        The commit is skipped if there are no changes and the ``note`` metadata is unchanged.
        """
        version_expr = f"{self.journal.next_number()}L AS _version"
        changes = {
            kind: rows.selectExpr(
                *([self._key] if kind == _DELETED else self.columns), version_expr
            )
            for kind, rows in zip(_KINDS, (inserted, updated, deleted), strict=True)
            if rows is not None
        }
        written_files = self._commit(changes, retired=(), note=note)
        if len(_sum_sizes_by_folder(self._files())) > MAX_PARTS:
            self.compact()
        return self._scan(_filter_files_by_kind(written_files, _INSERTED)).drop(
            "_version"
        )

    def changed_keys(self) -> DataFrame:
        """Return the keys that have an update or a tombstone."""
        return self._scan(
            _filter_files_by_kind(self._files(), _UPDATED, _DELETED)
        ).select(self._key)

    def forget(self, keys: DataFrame) -> None:
        """Purge all committed changes for these keys, rewriting only the files that contain them."""
        files = self._files()
        matched_df = self._scan(files, with_file=True).join(
            keys, self._key, "left_semi"
        )
        affected_files = {
            row[0]: files[row[0]]
            for row in matched_df.select("_file").distinct().collect()
        }
        self._rewrite(
            affected_files,
            lambda _, rows: joins.bloom_anti_join(rows, keys, [self._key]),
        )

    def compact(self) -> None:
        """Rewrite files with too many superseded rows and merge small files, leaving the rest untouched.

        Tombstones are dropped once they no longer supersede any row in a data file or the base.
        """
        files = self._files()
        folder_sizes = _sum_sizes_by_folder(files)
        data = _filter_files_by_kind(files, _INSERTED, _UPDATED)
        small = set(
            sorted(folder_sizes, key=folder_sizes.get)[: len(folder_sizes) // 2]
            if len(folder_sizes) > MAX_PARTS
            else ()
        )
        mostly_live = (
            self._mostly_current(data, files)
            if _filter_files_by_kind(files, _UPDATED, _DELETED)
            else data
        )
        retained = {
            file: size
            for file, size in data.items()
            if file in mostly_live and _get_parent_folder(file) not in small
        }
        if not small and len(retained) == len(data):
            return

        def drop_obsolete_rows(kind: str, rows: DataFrame) -> DataFrame:
            if kind != _DELETED:
                return self._current(rows, files)
            older_df = joins.prefilter(self._with_base(retained), rows, [self._key])
            older_df = older_df.selectExpr(
                f"{self._key} AS _older", "_version AS _written_in"
            )
            return rows.join(
                older_df,
                F.expr(f"{self._key} = _older AND _written_in < _version"),
                "left_semi",
            )

        self._rewrite(
            {file: size for file, size in files.items() if file not in retained},
            drop_obsolete_rows,
        )

    def vacuum(self) -> list[str]:
        """Delete files that have been rewritten. See ``CommitLog.vacuum``."""
        return self.journal.vacuum()

    def _files(self) -> _FileSizes:
        return self.journal.latest_note()["live"] if self.journal.committed() else {}

    def _scan(self, files: _FileSizes, with_file: bool = False) -> DataFrame:
        if not files:
            return create_empty_df(
                self._spark,
                self._base.schema.toDDL() + (", _file string" if with_file else ""),
            )
        rows = self._spark.read.schema(self._base.schema).parquet(
            *(f"{self.path}/{file}" for file in files)
        )
        return (
            rows.selectExpr(
                "*", "substring_index(_metadata.file_path, '/', -3) AS _file"
            )
            if with_file
            else rows
        )

    def _with_base(self, files: _FileSizes) -> DataFrame:
        data_files = _filter_files_by_kind(files, _INSERTED, _UPDATED)
        return self._base.union(self._scan(data_files)) if data_files else self._base

    def _current(self, rows: DataFrame, files: _FileSizes) -> DataFrame:
        """Drop superseded rows. Small change sets are broadcast; otherwise only candidate matches are shuffled."""
        change_files = _filter_files_by_kind(files, _UPDATED, _DELETED)
        if not change_files:
            return rows
        changes = self._scan(change_files)
        versions_df = changes.selectExpr(
            f"{self._key} AS _changed", "_version AS _changed_in"
        )
        is_outdated = F.expr(f"{self._key} = _changed AND _version < _changed_in")
        if self._are_few(change_files):
            return rows.join(F.broadcast(versions_df), is_outdated, "left_anti")
        live_df = joins.prefilter(rows, changes, [self._key]).join(
            versions_df.hint("merge"), is_outdated, "left_anti"
        )
        return joins.prefilter(rows, changes, [self._key], invert=True).union(live_df)

    def _settled(self, files: _FileSizes) -> DataFrame:
        """Return the live rows for a large change set, reusing the cached result across insert-only commits."""
        cached_files, rows = self._last_settled
        added = {
            file: size
            for file, size in _filter_files_by_kind(files, _INSERTED).items()
            if file not in cached_files
        }
        if {**cached_files, **added} == files:
            return rows.union(self._scan(added)) if added else rows
        rows = self._settle(
            self._with_base(files),
            self._scan(_filter_files_by_kind(files, _UPDATED, _DELETED)),
        )
        self._last_settled = files, rows
        return rows

    def _settle(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        """Drop rows superseded by ``changes``, returning a DataFrame that can be read repeatedly without a shuffle.

        Only keys and versions are joined to the changes. The resulting Bloom filter excludes all superseded rows plus
        a few live ones. These false positives are identified exactly and read from a materialized copy.
        """
        id_cols = [self._key, "_version"]
        prefilter_ids = partial(
            joins.prefilter, rows.select(*id_cols), changes, [self._key]
        )
        latest_df = aggregate_by(changes, [self._key], _changed_in="max(_version)")
        joined_df = prefilter_ids().join(latest_df.hint("merge"), self._key, "left")
        flagged_df = materialize(
            joined_df.selectExpr(
                *id_cols, "(_version < _changed_in) IS TRUE AS _is_outdated"
            )
        )
        bloom = materialize(
            joins.build_bloom_filter(flagged_df.filter("_is_outdated"), id_cols)
        )
        apply_bloom = partial(joins.apply_filter, bloom=bloom, keys=id_cols)
        live_ids = prefilter_ids(invert=True).union(
            flagged_df.filter("NOT _is_outdated").select(*id_cols)
        )
        false_positives = materialize(apply_bloom(live_ids))
        is_match = F.expr(f"{self._key} <=> _mistaken AND _version = _mistaken_in")
        candidates = apply_bloom(joins.prefilter(rows, false_positives, id_cols))
        recovered_df = candidates.join(
            false_positives.toDF("_mistaken", "_mistaken_in").hint("merge"),
            is_match,
            "left_semi",
        )
        return apply_bloom(rows, invert=True).union(materialize(recovered_df))

    def _are_few(self, changes: _FileSizes) -> bool:
        """Check whether these files' keys fit in a broadcast, which takes many times their compressed size."""
        if sum(changes.values()) > joins.BROADCAST_BYTES:
            return False
        if (size := self._broadcast_sizes.get(frozenset(changes))) is None:
            entry_size_expr = (
                f"2 * octet_length(string({self._key})) + {_BROADCAST_ENTRY_BYTES}"
            )
            size = (
                self._scan(changes)
                .coalesce(1)
                .selectExpr(f"sum({entry_size_expr})")
                .first()[0]
                or 0
            )
            self._broadcast_sizes = {frozenset(changes): size}
        return size <= joins.BROADCAST_BYTES

    def _mostly_current(self, data: _FileSizes, files: _FileSizes) -> set[str]:
        rows = self._scan(data, with_file=True)
        weights_df = rows.selectExpr("_file", f"-{LEAST_LIVE_SHARE} AS vote")
        weights_df = weights_df.union(
            self._current(rows, files).selectExpr("_file", "1")
        )
        return {
            row[0]
            for row in aggregate_by(weights_df, ["_file"], lead="sum(vote)")
            .filter("lead >= 0")
            .collect()
        }

    def _rewrite(
        self, files: _FileSizes, filter_fn: Callable[[str, DataFrame], DataFrame]
    ) -> None:
        files_by_kind = {
            kind: kind_files
            for kind in _KINDS
            if (kind_files := _filter_files_by_kind(files, kind))
        }
        retained_by_kind = {
            kind: filter_fn(kind, self._scan(kind_files)).coalesce(
                ceil(sum(kind_files.values()) / FILE_BYTES)
            )
            for kind, kind_files in files_by_kind.items()
        }
        self._commit(retained_by_kind, retired=files, note={})

    def _commit(
        self, changes: Mapping[str, DataFrame], retired: Collection[str], note: Mapping
    ) -> _FileSizes:
        prev_note = self.journal.latest_note()
        commit_name = self.journal.begin("commit")

        def write_changes(kind: str) -> _FileSizes:
            folder = f"{commit_name}/{kind}"
            changes[kind].write.parquet(f"{self.path}/{folder}")
            files = {
                f"{folder}/{file.name}": file.size
                for file in self.journal.location(folder).files()
            }
            if len(files) > 1 or not self._scan(files).isEmpty():
                return files
            self.journal.vacuum(files)
            return {}

        write_results = run_concurrently(
            self._spark, *(partial(write_changes, kind) for kind in changes)
        )
        written_files = {
            file: size for files in write_results for file, size in files.items()
        }
        if (
            written_files
            or retired
            or any(prev_note.get(field) != value for field, value in note.items())
        ):
            live = {
                file: size
                for file, size in prev_note.get("live", {}).items()
                if file not in retired
            } | written_files
            self.journal.commit(commit_name, **{**prev_note, **note, "live": live})
            _log.info("Stored %s/%s", self.path, commit_name)
        else:
            self.journal.vacuum([commit_name])
        return written_files


def _filter_files_by_kind(files: _FileSizes, *kinds: str) -> _FileSizes:
    return {file: size for file, size in files.items() if file.split("/")[1] in kinds}


def _get_parent_folder(file: str) -> str:
    return file.rsplit("/", 1)[0]


def _sum_sizes_by_folder(files: _FileSizes) -> Counter:
    sizes = Counter()
    for file, size in files.items():
        sizes[_get_parent_folder(file)] += size
    return sizes
