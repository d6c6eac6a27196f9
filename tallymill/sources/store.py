"""Keyed Parquet tables with atomic commits, for incremental and streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.aggregates import get_latest_per_key
from tallymill.plans.filesystem import create_marker, exists, list_directory
from tallymill.sources.tables import write_table

DELETED = "_deleted"

WriteFn = Callable[[str, DataFrame], DataFrame]

_COMMIT_MARKER = "_COMMITTED"
_COMPACT_EVERY = 16


@dataclass(frozen=True)
class TableSpec:
    """The schema, key and merge behavior of a stored table.

    Rows are upserted by key; a row whose ``DELETED`` column is true is a tombstone that deletes its key.
    An ``additive`` table sums the values per key instead. A table without a key is append-only.
    Files are sorted by ``order``, so a ``prefilter`` on those columns can skip most of them.
    """

    schema: str
    key: Sequence[str] = ()
    additive: bool = False
    order: Sequence[str] = ()


class TableStore:
    """Tables under one path, as of the latest commit when the store was opened. Supports a single writer.

    Each commit is a new directory holding the changed rows and a commit marker. The marker is written
    last, so an interrupted run has no effect. Commit cost scales with the size of the change, not the
    table. Every 16th commit is a compaction: it writes a full snapshot of each keyed table and, for each
    append-only table, an immutable pack of the rows added since the previous compaction. The store never
    deletes files; see ``obsolete_folders``.
    """

    def __init__(
        self, spark: SparkSession, path: str, tables: Mapping[str, TableSpec]
    ) -> None:
        self._spark = spark
        self._path = path
        self._tables = tables
        self._folders: dict[int, str] = {}
        found_compaction = False
        for name in reversed(
            [name for name in list_directory(spark, path) if name.startswith("commit-")]
        ):
            commit_number = int(name.split("-")[1])
            is_needed = (
                not found_compaction
                or _is_compaction_commit(commit_number)
                and self._has_packs
            )
            if is_needed and exists(spark, f"{path}/{name}/{_COMMIT_MARKER}"):
                self._folders[commit_number] = f"{path}/{name}"
                found_compaction |= _is_compaction_commit(commit_number)

    @property
    def n_commits(self) -> int:
        """The total number of completed commits."""
        return max(self._folders, default=0)

    def obsolete_folders(self) -> list[str]:
        """List unused directories from earlier commits. They are safe to delete once no older reader remains."""
        folders = [
            f"{self._path}/{name}" for name in list_directory(self._spark, self._path)
        ]
        latest_folder = self._folders.get(self.n_commits, "")
        obsolete_commits = [
            f
            for f in folders
            if f"{self._path}/commit-" < f < latest_folder
            and f not in self._folders.values()
        ]
        pack_folders = [
            folder
            for n, folder in self._folders.items()
            if n + _COMPACT_EVERY <= self.n_commits
        ]
        keyed_tables = [name for name, spec in self._tables.items() if spec.key]
        return obsolete_commits + [
            self._compacted(folder, name)
            for folder in pack_folders
            for name in keyed_tables
        ]

    def read(self, name: str, prefilter: str = "true") -> DataFrame:
        """Read the current rows of a table.

        ``prefilter`` is applied before row versions are merged, which enables file skipping.
        If it matches a row, it must also match every later row with the same key.
        """
        return self._merged(name, self._paths(name), prefilter)

    @contextmanager
    def commit(self) -> Iterator[WriteFn]:
        """Yield ``write(name, changes)`` and commit its writes atomically if the block exits without error.

        ``write`` returns a DataFrame that reads the written changes, for use in deriving changes to other tables.
        """
        commit_number = self.n_commits + 1
        folder = f"{self._path}/commit-{commit_number:010d}-{uuid.uuid4().hex}"
        yield lambda name, changes: self._write(name, changes, f"{folder}/{name}")
        if _is_compaction_commit(commit_number):
            for name, spec in self._tables.items():
                paths = [
                    path for path in self._paths(name) if not path.endswith(".pack")
                ]
                merged_df = self._merged(name, [*paths, f"{folder}/{name}"])
                write_table(
                    merged_df.orderBy(*spec.order) if spec.order else merged_df,
                    self._compacted(folder, name),
                )
        create_marker(self._spark, f"{folder}/{_COMMIT_MARKER}")
        if _is_compaction_commit(commit_number):
            self._folders = {
                n: old_folder
                for n, old_folder in self._folders.items()
                if _is_compaction_commit(n) and self._has_packs
            }
        self._folders[commit_number] = folder

    @property
    def _has_packs(self) -> bool:
        return not all(spec.key for spec in self._tables.values())

    def _write(self, name: str, df: DataFrame, path: str) -> DataFrame:
        sort_columns = self._tables[name].order
        return write_table(
            df.sortWithinPartitions(*sort_columns) if sort_columns else df, path
        )

    def _compacted(self, folder: str, name: str) -> str:
        return f"{folder}/{name}.{'whole' if self._tables[name].key else 'pack'}"

    def _paths(self, name: str) -> list[str]:
        first_commit = (
            self.n_commits - self.n_commits % _COMPACT_EVERY
            if self._tables[name].key
            else 0
        )
        return [
            (
                self._compacted(folder, name)
                if _is_compaction_commit(commit_number)
                else f"{folder}/{name}"
            )
            for commit_number, folder in self._folders.items()
            if commit_number >= first_commit
        ]

    def _merged(
        self, name: str, paths: list[str], prefilter: str = "true"
    ) -> DataFrame:
        spec = self._tables[name]
        paths = [path for path in paths if exists(self._spark, path)]
        df = (
            self._spark.read.schema(f"{spec.schema}, {DELETED} boolean")
            .parquet(*paths)
            .where(prefilter)
        )
        columns = df.columns[:-1]
        if not spec.key or not paths:
            return df.select(columns)
        if spec.additive:
            sums = [
                F.sum(column).alias(column)
                for column in columns
                if column not in spec.key
            ]
            return df.groupBy(*spec.key).agg(*sums).select(columns)
        commit_number = F.regexp_extract(
            "_metadata.file_path", r"/commit-(\d+)-\w+/[^/]+/[^/]+$", 1
        )
        latest_df = get_latest_per_key(
            df.withColumn("_commit", commit_number.cast("bigint")), spec.key, "_commit"
        )
        return latest_df.where(f"{DELETED} IS NOT TRUE").select(columns)


def _is_compaction_commit(commit_number: int) -> bool:
    return commit_number % _COMPACT_EVERY == 0
