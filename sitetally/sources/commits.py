"""Commit log that tracks which data versions make up each partition of a table.

    <table>/_data/_version=<id>/<column>=<value>/  immutable data files of one partition
    <table>/_commits/<number>.json                 maps each partition to the versions that contain its rows

A writer adds a data version and then the next commit, which is a single small file. Readers use the latest commit,
so a write is atomic even if the writer is interrupted, and it never modifies files that are being read.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitetally.naming import VERSION
from sitetally.operators.joins import union_with_label
from sitetally.operators.rows import no_rows
from sitetally.scratch import create_text, exists, list_folder, read_text

DATA = "_data"
_COMMITS, _SUFFIX = "_commits", ".json"


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table after this job read it. None of this job's changes were applied."""


def merge_schemas(schema: StructType, previous_schema: StructType) -> StructType:
    """Return `schema` followed by the columns that exist only in `previous_schema`."""
    names = {name.lower() for name in schema.names}
    return StructType(
        [
            *schema,
            *(column for column in previous_schema if column.name.lower() not in names),
        ]
    )


@dataclass(frozen=True)
class Commit:
    """A snapshot of the table at `path`. Commit 0 is the empty state before the first write."""

    spark: SparkSession
    path: str
    number: int = 0
    # Includes every column that has ever been written.
    schema: StructType = field(default_factory=StructType)
    # Maps the folder name of each non-empty partition to its data versions.
    versions: Mapping[str, Collection[str]] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, path: str, number: int | None = None) -> Commit:
        """Load a commit by number, defaulting to the latest."""
        number = (
            max(list_commit_numbers(spark, path), default=0)
            if number is None
            else number
        )
        if not number:
            return cls(spark, path)
        metadata = json.loads(read_text(spark, _get_commit_path(path, number)))
        return cls(
            spark,
            path,
            number,
            StructType.fromJson(metadata["schema"]),
            metadata["versions"],
        )

    def version_folder(self, version: str) -> str:
        return f"{self.path}/{DATA}/{VERSION}={version}"

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the data folders of the given partitions, defaulting to all partitions."""
        names = sorted(self.versions if partitions is None else partitions)
        return [
            f"{self.version_folder(version)}/{name}"
            for name in names
            for version in self.versions.get(name, ())
        ]

    def read(
        self, schema: StructType, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the given columns and partitions, with the partition column last. Other partitions are not listed."""
        folders = self.folders(partitions)
        if not folders:
            return no_rows(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.path}/{DATA}")
            .parquet(*folders)
            .drop(VERSION)
        )

    def succeed(
        self, version: str, schema: StructType, overwritten: Collection[str]
    ) -> Commit:
        """Commit a written data version, replacing the `overwritten` partitions and appending to the others."""
        versions = {
            name: list(version_ids)
            for name, version_ids in self.versions.items()
            if name not in overwritten
        }
        for name in _list_partitions(self.spark, self.version_folder(version)):
            versions.setdefault(name, []).append(version)
        return self.followed_by(versions, schema)

    def followed_by(
        self, versions: Mapping[str, Collection[str]], schema: StructType
    ) -> Commit:
        """Write the next commit, unless the table already has one and no partition would change."""
        if self.number and versions == self.versions:
            return self
        next_commit = Commit(
            self.spark,
            self.path,
            self.number + 1,
            merge_schemas(schema, self.schema),
            versions,
        )
        content = json.dumps(
            {"schema": next_commit.schema.jsonValue(), "versions": versions},
            sort_keys=True,
        )
        try:
            create_text(
                self.spark, _get_commit_path(self.path, next_commit.number), content
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another job; run this one again"
            ) from exc
        return next_commit


def _get_commit_path(path: str, number: int) -> str:
    return f"{path}/{_COMMITS}/{number:012}{_SUFFIX}"


def _list_partitions(spark: SparkSession, folder: str) -> list[str]:
    return sorted(name for name in list_folder(spark, folder) if "=" in name)


def list_commit_numbers(spark: SparkSession, path: str) -> list[int]:
    """Return a table's commit numbers, oldest first."""
    names = list_folder(spark, f"{path}/{_COMMITS}")
    return sorted(
        int(name.removesuffix(_SUFFIX)) for name in names if name.endswith(_SUFFIX)
    )


def read_table(spark: SparkSession, path: str, commit: int | None = None) -> DataFrame:
    """Read any table written by a job, either in its current state or as of an earlier `commit`."""
    snapshot = Commit.load(spark, path, commit)
    return (
        snapshot.read(snapshot.schema) if snapshot.number else spark.read.parquet(path)
    )


def read_table_changes(
    spark: SparkSession, path: str, since: int, until: int | None = None
) -> DataFrame:
    """Return the change feed between two commits, for keeping a downstream copy in sync.

    The `movement` column is `entered` for inserted rows and `left` for deleted rows. Only data versions that differ
    between the two commits are read. With `since=0`, every row is an insert.
    """
    before = Commit.load(spark, path, since)
    after = Commit.load(spark, path, until)

    def read_version_diff(commit: Commit, other: Commit) -> DataFrame:
        diff = {
            name: set(ids) - set(other.versions.get(name, ()))
            for name, ids in commit.versions.items()
        }
        return replace(commit, versions=diff).read(after.schema)

    old = read_version_diff(before, after)
    new = read_version_diff(after, before)
    changes = {
        "left": old.exceptAll(new.select(*old.columns)),
        "entered": new.exceptAll(old.select(*new.columns)),
    }
    return union_with_label("movement", changes)


def iter_changed_partitions(
    spark: SparkSession, path: str
) -> Iterator[tuple[int, list[str]]]:
    """Yield each commit number and the partitions it changed, oldest first. Only metadata is read."""
    commits = (
        Commit.load(spark, path, number)
        for number in (0, *list_commit_numbers(spark, path))
    )
    for before, after in pairwise(commits):
        names = {*before.versions, *after.versions}
        yield after.number, sorted(
            name
            for name in names
            if before.versions.get(name) != after.versions.get(name)
        )


def restore_commit(
    spark: SparkSession,
    path: str,
    number: int,
    partitions: Collection[str] | None = None,
) -> Commit:
    """Roll back a table, or only the given `partitions`, to an earlier commit to undo a bad load.

    No data is copied. The rollback is a new commit, so it appears in `read_table_changes` and can itself be undone.
    Watermarks are not changed; rewind them to reload the affected days.
    """
    current = Commit.load(spark, path)
    target = Commit.load(spark, path, number)
    if not current.number:
        raise FileNotFoundError(f"{path} has no commits")
    known_partitions = {*current.versions, *target.versions}
    to_restore = known_partitions if partitions is None else set(partitions)
    if unknown_partitions := to_restore - known_partitions:
        raise ValueError(
            f"neither commit of {path} has {', '.join(sorted(unknown_partitions))}"
        )
    for folder in sorted(set(target.folders(to_restore)) - set(current.folders())):
        if not exists(spark, folder):
            raise FileNotFoundError(
                f"{folder} has been expired, so commit {number} cannot be restored"
            )
    versions = {
        name: version_ids
        for name, version_ids in current.versions.items()
        if name not in to_restore
    }
    versions |= {
        name: version_ids
        for name, version_ids in target.versions.items()
        if name in to_restore
    }
    return current.followed_by(versions, current.schema)


def find_superseded_folders(
    spark: SparkSession, path: str, keep_commits: int = 1
) -> list[str]:
    """Return the data folders not referenced by the last `keep_commits` commits.

    They can be expired while no job is writing to the table.
    """
    if keep_commits < 1:
        raise ValueError("keep at least the latest commit")
    retained = [
        Commit.load(spark, path, number)
        for number in list_commit_numbers(spark, path)[-keep_commits:]
    ]
    parents = (
        [
            path,
            *(f"{path}/{DATA}/{name}" for name in list_folder(spark, f"{path}/{DATA}")),
        ]
        if retained
        else []
    )
    existing_folders = {
        f"{parent}/{name}"
        for parent in parents
        for name in _list_partitions(spark, parent)
    }
    return sorted(
        existing_folders.difference(*(commit.folders() for commit in retained))
    )
