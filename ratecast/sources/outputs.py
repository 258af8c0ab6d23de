"""Versioned Parquet output tables with atomic commits.

Each write creates a new version folder, followed by a small commit file::

    ratings/table_version=1/part-...parquet
    ratings/_commits/1.json

Readers use the latest commit, so interrupted writes are never visible, reruns cannot duplicate rows,
and a job can read the table it is overwriting. Each table supports one writer at a time.

A plain Parquet reader ignores commits and would union all version folders. Whenever that would not match the
table's contents, a non-Parquet guard file is present, so such a reader fails rather than returning wrong results.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratecast.errors import MissingTableError, RatecastError
from ratecast.files import SharedPath
from ratecast.scratch import choose_compression
from ratecast.session import run_concurrently

CommitMetadata = Mapping[str, Any]

GUARD_FILE_NAME = "read-this-table-through-its-commits.parquet"
GUARD_FILE_TEXT = """\
This folder holds superseded, unfinished or unmerged rows, so it must not be read as plain Parquet.
Read it with ratecast.sources.outputs.Table, or copy it with `ratecast export`.
"""


@dataclass(frozen=True)
class Commit:
    """A table snapshot, made up of the committed versions from ``base`` through ``version``.

    ``merge``, if set, holds the ``key`` and the name of the ``rule`` used to merge rows across versions.
    """

    version: int
    base: int
    base_bytes: int
    appended_bytes: int
    schema: dict
    note: dict
    merge: dict | None = None


class Table:
    """A versioned output table. A commit's ``note`` holds JSON metadata, such as a job's progress."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = SharedPath(spark, path)
        self._created: list[int] = []
        self._published: Commit | None = None
        self._merge: dict | None = None

    def latest(self) -> Commit | None:
        """Return the latest commit, or ``None`` if nothing has been committed yet."""
        if self._wrote_last():
            return self._published
        versions = self._committed_versions()
        if not versions:
            return None
        return Commit(**json.loads(self._commit_file(versions[-1]).read_text()))

    def note(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if there is no commit."""
        commit = self.latest()
        return commit.note if commit else {}

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table as of ``commit`` (default: latest). Raise if it contains unmerged changes."""
        commit = commit or self.require()
        return self._scan(commit, self._versions(commit))

    def require(self) -> Commit:
        """Return the latest commit, or raise ``MissingTableError`` if there is none."""
        commit = self.latest()
        if commit is None:
            raise MissingTableError(f"{self.path} holds no finished table")
        return commit

    def replace(
        self,
        rows: DataFrame,
        metadata: CommitMetadata | None = None,
        partition_by: str | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame that reads the written files.

        ``verify`` is called on the written rows before the commit; if it raises, the table is unchanged.
        """
        previous = self.latest()
        with self._guarded(plain_afterwards=previous is None):
            commit = self._write(rows, metadata, partition_by)
            written_df = self._scan(commit, [commit.version])
            if verify:
                verify(written_df)
            self._publish(commit)
        if previous:
            self._remove_own_versions_before(previous.base)
        return written_df

    def append(
        self,
        rows: DataFrame,
        metadata: CommitMetadata | None = None,
        partition_by: str | None = None,
    ) -> Commit:
        """Append ``rows`` to the table without rewriting existing data."""
        if previous := self.latest():
            self._check_merge(previous)
        with self._guarded(plain_afterwards=not (previous and self._merge)):
            commit = self._write(rows, metadata, partition_by)
            if previous:
                appended_bytes = previous.appended_bytes + commit.base_bytes
                commit = replace(
                    commit,
                    base=previous.base,
                    base_bytes=previous.base_bytes,
                    appended_bytes=appended_bytes,
                )
            self._publish(commit)
        return commit

    @contextmanager
    def _guarded(self, plain_afterwards: bool) -> Iterator[None]:
        """Block plain Parquet reads during a write. The guard file stays if it already existed or the write fails."""
        guard_file = self._data(0) / GUARD_FILE_NAME
        if owns_guard := not guard_file.exists():
            guard_file.create_text(GUARD_FILE_TEXT)
        yield
        if owns_guard and plain_afterwards:
            guard_file.remove()

    def _check_merge(self, commit: Commit) -> None:
        if commit.merge != self._merge:
            raise RatecastError(
                f"{self.path} merges its changes by {commit.merge}; open it as its job does"
            )

    def _write(
        self, rows: DataFrame, metadata: CommitMetadata | None, partition_by: str | None
    ) -> Commit:
        """Write a new version and return an unpublished commit whose snapshot contains only that version."""
        existing = (
            [self._published.version]
            if self._wrote_last()
            else _list_file_numbers(self._folder, r"table_version=(\d+)")
        )
        version = max(existing, default=0) + 1
        target = self._data(version)
        rows.write.parquet(
            target.location, "errorifexists", partition_by, choose_compression(rows)
        )
        return Commit(
            version,
            version,
            target.size(),
            0,
            rows.schema.jsonValue(),
            dict(metadata or {}),
            self._merge,
        )

    def _publish(self, commit: Commit) -> None:
        self._commit_file(commit.version).create_text(
            json.dumps(asdict(commit), indent=1)
        )
        self._created.append(commit.version)
        self._published = commit

    def _wrote_last(self) -> bool:
        """Return whether this instance's last commit is the latest write, so streams can skip listing all versions."""
        if self._published is None:
            return False
        next_version = self._published.version + 1
        return not (
            self._data(next_version).exists()
            or self._commit_file(next_version).exists()
        )

    def _remove_own_versions_before(self, min_retained_version: int) -> None:
        """Delete old versions so that a long-running writer does not fill the disk.

        Only versions written by this instance are deleted. The previous snapshot is retained
        for readers that are still using it.
        """
        while self._created and self._created[0] < min_retained_version:
            self._data(self._created.pop(0)).remove()

    def _data(self, version: int) -> SharedPath:
        return self._folder / f"table_version={version}"

    def _commit_file(self, version: int) -> SharedPath:
        return self._folder / f"_commits/{version}.json"

    def _committed_versions(self) -> list[int]:
        return _list_file_numbers(self._folder / "_commits", r"(\d+)\.json")

    def _versions(self, commit: Commit) -> list[int]:
        if commit.base == commit.version:
            return [commit.version]
        self._check_merge(commit)
        return [
            version
            for version in self._committed_versions()
            if commit.base <= version <= commit.version
        ]

    def _scan(self, commit: Commit, versions: Sequence[int]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        paths = [f"{self.path}/table_version={version}" for version in versions]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )


class KeyedTable(Table):
    """A merge-on-read table that holds one row per key and supports upserts.

    An upsert writes only the changed keys, so its cost scales with the change rather than the table size.
    ``combine`` merges a key's old and new rows into one at read time, and must be commutative and
    associative. The table is compacted once the changes are larger than the base version.
    """

    MIN_CHANGES_TO_FOLD = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path)
        self._key = list(key)
        self._combine = combine
        self._merge = {"key": self._key, "rule": combine.__name__.lstrip("_")}

    def read(self, commit: Commit | None = None) -> DataFrame:
        commit = commit or self.require()
        base_version, *change_versions = self._versions(commit)
        base_df = self._scan(commit, [base_version])
        if not change_versions:
            return base_df
        changes_df = self._scan(commit, change_versions)
        join_condition = [
            base_df[name].eqNullSafe(changes_df[name]) for name in self._key
        ]
        affected_df = base_df.join(changes_df, join_condition, "left_semi").unionByName(
            changes_df
        )
        return base_df.join(changes_df, join_condition, "left_anti").unionByName(
            self._combine(affected_df)
        )

    def upsert(self, rows: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Insert new keys and update existing ones. ``rows`` may contain duplicate keys."""
        commit = self.append(self._combine(rows), metadata)
        if (
            commit.appended_bytes > commit.base_bytes
            and commit.version - commit.base >= self.MIN_CHANGES_TO_FOLD
        ):
            self.compact()

    def compact(self) -> DataFrame:
        """Compact the table into a single version and return a DataFrame that reads it without merging."""
        commit = self.require()
        rows = self.read(commit)
        return (
            rows if commit.version == commit.base else self.replace(rows, commit.note)
        )


def write_tables(
    output_dir: str,
    tables: Mapping[str, DataFrame],
    metadata: CommitMetadata | None = None,
) -> dict[str, DataFrame]:
    """Overwrite several tables in ``output_dir`` concurrently and return the written DataFrames by table name."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(Table(spark, f"{output_dir}/{name}").replace, df, metadata)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def _list_file_numbers(folder: SharedPath, pattern: str) -> list[int]:
    return sorted(
        int(match[1])
        for name in folder.names()
        if (match := re.fullmatch(pattern, name))
    )
