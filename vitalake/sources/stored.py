"""Parquet tables with atomic writes.

Spark cannot overwrite a directory that it is reading, and a failed overwrite loses the table. Every write
therefore goes to a new subdirectory and becomes visible only once an empty marker file commits it::

    customers/
        00000001.full.1f0c9a2e./                 full snapshot
        00000002.changes.77b3d410.batch-1/       change set for one batch
        00000003.changes.c5e81b09.batch-2/       no marker: uncommitted, never read
        _committed/

Reads apply later change sets to the latest snapshot (merge-on-read), so the cost of an upsert scales with the batch,
not the table. Each table should have one writer at a time: a write that conflicts with a concurrent commit fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalake.operators.frames import union_all
from vitalake.operators.keyed import latest_per_key, upsert
from vitalake.operators.lookup import fits_broadcast
from vitalake.operators.narrowing import bloom_filter_sql
from vitalake.sources.folders import HadoopPath, ManagedDirectory
from vitalake.tables import VERSION_COLUMN

MAX_CHANGE_SETS = 16
"""The number of pending change sets at which they are merged into one."""

MAX_CHANGED_FRACTION = 0.1
"""If those change sets exceed this fraction of the snapshot's size in bytes, the whole table is compacted instead."""

_FULL = "full"
_COMPACTED = "compacted"
_CHANGES = "changes"
_BUNDLED = "bundled"
_TOMBSTONE_COLUMN = "_removed"
_SCHEMA_FILE = "_schema.json"

# Subdirectories written by this application, keyed by their unique names. Only these are ever deleted.
_own_folders: dict[str, ManagedDirectory] = {}


class WriteConflictError(OSError):
    """A concurrent writer modified the table. The write had no effect and can be retried."""


class _Commit(NamedTuple):
    """Commit metadata, encoded in a subdirectory name."""

    number: str
    kind: str
    token: str
    label: str

    def __str__(self) -> str:
        return ".".join(self)


class StoredTable:
    """A table stored in a directory. Supports upserts if it has ``keys``, and appends otherwise."""

    def __init__(
        self,
        table_dir: HadoopPath,
        keys: Sequence[str] = (),
        on_commit: Callable[[], None] = lambda: None,
    ):
        self.spark = table_dir.spark
        self.folder = table_dir
        self.keys = tuple(keys)
        self._markers = table_dir / "_committed"
        self._frames: dict[_Commit, DataFrame] = {}
        self._on_commit = on_commit

    def exists(self) -> bool:
        return bool(self._markers.names())

    def holds(self, label: str) -> bool:
        """Return whether a write with this label was committed since the table was last overwritten."""
        return any(commit.label == label for commit in self._writes_since(_FULL))

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the result."""
        return self._rows().drop(VERSION_COLUMN)

    def read_versioned(self) -> DataFrame:
        """Return the current rows with ``VERSION_COLUMN``, which is null unless the row came from a numbered batch."""
        df = self._rows()
        return (
            df
            if VERSION_COLUMN in df.columns
            else df.withColumn(VERSION_COLUMN, F.lit(None).cast("int"))
        )

    def as_sql(self) -> str:
        """Return a SQL query equivalent to ``read`` that depends only on the data files.

        If the changed keys are too large to broadcast, a Bloom filter lets unaffected rows skip the shuffle join.
        """
        dtypes = self.read().dtypes
        commits = self._current_writes()
        key_list = ", ".join(self.keys)
        column_list = ", ".join(f"`{name}`" for name, _ in dtypes)

        def build_select(commit: _Commit) -> str:
            stored_columns = {name: f"`{name}`" for name in self._frame(commit).columns}
            target_dtypes = [*dtypes, (_TOMBSTONE_COLUMN, "boolean")]
            projection = ", ".join(
                f"CAST({stored_columns.get(name, 'NULL')} AS {dtype}) `{name}`"
                for name, dtype in target_dtypes
            )
            return f"SELECT {projection}, {commit.number} _sequence FROM parquet.`{(self.folder / str(commit)).uri()}`"

        base_sql, *change_queries = map(build_select, commits)
        if not (self.keys and change_queries):
            return f"SELECT {column_list} FROM ({' UNION ALL '.join([base_sql, *change_queries])})"
        join_condition = " AND ".join(
            f"base.{key} <=> changes.{key}" for key in self.keys
        )
        if fits_broadcast(
            union_all(self._frame(commit).select(*self.keys) for commit in commits[1:])
        ):
            unchanged_sql = (
                f"SELECT {column_list} FROM base ANTI JOIN changes ON {join_condition}"
            )
        else:
            candidates_sql, unaffected_sql = (
                bloom_filter_sql("base", "changes", self.keys, negate)
                for negate in (False, True)
            )
            unchanged_sql = f"""
                SELECT {column_list} FROM ({unaffected_sql})
                UNION ALL
                SELECT {column_list} FROM ({candidates_sql}) base ANTI JOIN changes ON {join_condition}"""
        return f"""
            WITH base AS ({base_sql}), changes AS ({" UNION ALL ".join(change_queries)})
            {unchanged_sql}
            UNION ALL
            SELECT {column_list}
            FROM (SELECT *, row_number() OVER (PARTITION BY {key_list} ORDER BY _sequence DESC) _age FROM changes)
            WHERE _age = 1 AND {_TOMBSTONE_COLUMN} IS NOT true"""

    def last_changes(self) -> DataFrame:
        """Read the rows of the most recent upsert or append from storage."""
        *_, last_commit = (
            commit
            for commit in self._writes_since(_FULL)
            if commit.kind in (_FULL, _CHANGES)
        )
        return self._frame(last_commit).drop(_TOMBSTONE_COLUMN, VERSION_COLUMN)

    def create_if_absent(self, schema: StructType | str) -> None:
        """Create an empty table if none exists, so that it can be read before any data arrives."""
        if not self.exists():
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._finish(self._begin(_FULL), struct_type)

    def replace(
        self, df: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, _FULL, label, partition_by)

    def upsert(
        self, df: DataFrame, label: str = "", remove_where: Column | None = None
    ) -> None:
        """Update or insert the rows of ``df``, whose keys must be unique.

        Rows matching ``remove_where`` are treated as deletes. New columns are added to the table's schema.
        """
        if not self.keys:
            raise ValueError(f"The table in {self.folder.path} has no key to merge on.")
        changes_df = df.withColumn(
            _TOMBSTONE_COLUMN,
            F.lit(False) if remove_where is None else remove_where.eqNullSafe(True),
        )
        if self.exists():
            self._add_changes(changes_df, label)
        else:
            self.replace(
                changes_df.where(f"NOT {_TOMBSTONE_COLUMN}").drop(_TOMBSTONE_COLUMN),
                label,
            )

    def remove(self, keys: DataFrame) -> None:
        """Delete the rows matching ``keys``, which must not contain duplicates."""
        self.upsert(keys.select(*self.keys), remove_where=F.lit(True))

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows to a table without a key."""
        if self.keys:
            raise ValueError(f"The table in {self.folder.path} has a key; use upsert.")
        if self.exists():
            self._add_changes(df, label)
        else:
            self.replace(df, label)

    def compact(self) -> None:
        """Merge pending change sets into a new snapshot, so that reads are a plain scan again."""
        if len(self._current_writes()) > 1:
            self._write(self._rows(), _COMPACTED)
            self._frames.clear()

    def superseded(self) -> list[str]:
        """List unreferenced subdirectories: superseded commits and uncommitted writes."""
        active_dirs = {str(commit) for commit in self._current_writes()}
        return [
            name
            for name in self.folder.names()
            if name[0].isdigit() and name not in active_dirs
        ]

    def discard_superseded(self) -> None:
        """Delete unreferenced subdirectories written by this application, invalidating DataFrames that read them."""
        for name in self.superseded():
            if (
                name in _own_folders
                and _own_folders[name].uri() == (self.folder / name).uri()
            ):
                _own_folders.pop(name).remove()

    def _rows(self) -> DataFrame:
        commits = self._current_writes()
        if not commits:
            raise FileNotFoundError(f"No table is stored in {self.folder.path}.")
        base_df, *change_sets = map(self._frame, commits)
        if not (self.keys and change_sets):
            return union_all([base_df, *change_sets])
        order_columns = ["_sequence"] if len(change_sets) > 1 else []
        merged_df = upsert(
            base_df, _union_with_sequence(change_sets), self.keys, *order_columns
        )
        return merged_df.where(f"{_TOMBSTONE_COLUMN} IS NOT true").drop(
            "_sequence", _TOMBSTONE_COLUMN
        )

    def _add_changes(self, df: DataFrame, label: str) -> None:
        self._write(df, _CHANGES, label)
        base_commit, *change_commits = self._current_writes()
        if len(change_commits) < MAX_CHANGE_SETS:
            return
        if sum(map(self._size, change_commits)) > MAX_CHANGED_FRACTION * self._size(
            base_commit
        ):
            self.compact()
        else:
            changes_df = _union_with_sequence(map(self._frame, change_commits))
            net_changes_df = (
                latest_per_key(changes_df, self.keys, "_sequence")
                if self.keys
                else changes_df
            )
            self._write(net_changes_df.drop("_sequence"), _BUNDLED)
            self._frames.clear()

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str = "",
        partition_by: Sequence[str] = (),
    ) -> None:
        commit_dir = self._begin(kind, label)
        df.write.parquet(
            (self.folder / commit_dir).path,
            partitionBy=list(partition_by) or None,
            compression="zstd",
        )
        self._finish(commit_dir, df.schema)

    def _begin(self, kind: str, label: str = "") -> str:
        commit_dir = str(
            _Commit(
                f"{len(self._markers.names()) + 1:08d}",
                kind,
                uuid.uuid4().hex[:8],
                label,
            )
        )
        _own_folders[commit_dir] = ManagedDirectory(self.folder, commit_dir)
        return commit_dir

    def _finish(self, commit_dir: str, schema: StructType) -> None:
        (self.folder / commit_dir / _SCHEMA_FILE).create(schema.json())
        self.commit(commit_dir)
        self._on_commit()

    def commit(self, commit_dir: str) -> None:
        """Commit a fully written subdirectory. This is the single step that makes a write visible."""
        pending = _Commit(*commit_dir.split(".", 3))
        concurrent_kinds = {
            other.kind
            for other in self._writes_since()
            if other.number >= pending.number
        }
        is_append_only = not self.keys and concurrent_kinds | {pending.kind} == {
            _CHANGES
        }
        if concurrent_kinds and not is_append_only:
            raise WriteConflictError(
                f"Another job wrote to {self.folder.path} meanwhile."
            )
        (self._markers / commit_dir).create()

    def _current_writes(self) -> list[_Commit]:
        commits = self._writes_since(_FULL, _COMPACTED)
        return commits[:1] + _get_commits_from_last(commits[1:], [_BUNDLED])

    def _writes_since(self, *kinds: str) -> list[_Commit]:
        return _get_commits_from_last(
            [_Commit(*name.split(".", 3)) for name in self._markers.names()], kinds
        )

    def _size(self, commit: _Commit) -> int:
        return (self.folder / str(commit)).size()

    def _frame(self, commit: _Commit) -> DataFrame:
        if commit not in self._frames:
            commit_path = self.folder / str(commit)
            schema = StructType.fromJson(
                json.loads((commit_path / _SCHEMA_FILE).read_text())
            )
            self._frames[commit] = self.spark.read.schema(schema).parquet(
                commit_path.path
            )
        return self._frames[commit]


def _get_commits_from_last(
    commits: list[_Commit], kinds: Sequence[str]
) -> list[_Commit]:
    """Return the last commit matching ``kinds`` and all later commits, or all commits if none matches."""
    start = max(
        (index for index, commit in enumerate(commits) if commit.kind in kinds),
        default=0,
    )
    return commits[start:]


def _union_with_sequence(change_sets: Iterable[DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr("*", f"{index} AS _sequence")
        for index, df in enumerate(change_sets)
    )
