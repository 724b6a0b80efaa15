"""Parquet output tables published by the jobs. Each table supports one writer at a time."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, concat, concat_ws, desc, lit, rank
from pyspark.sql.types import StructType

from sitetally.naming import TABLE_NUMBER
from sitetally.operators.joins import null_safe_join, union_by_name
from sitetally.operators.rows import conform_to_schema, no_rows
from sitetally.scratch import (
    exists,
    materialize,
    move,
    list_folder,
    create_scratch_folder,
    scratch_scope,
)
from sitetally.sources.commits import DATA, Commit, merge_schemas

logger = logging.getLogger(__name__)

# A partition spread across more data versions than this is compacted into one.
MAX_VERSIONS = 32
_IN_SCOPE = "in scope"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Release 0.2 wrote a placeholder row with this column set when all of a partition's rows were deleted.
_PLACEHOLDER = "_placeholder"

# (table number, partition folder name)
_Partition = tuple[int, str]


def save_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Write a full table snapshot and read it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if nothing has been appended yet."""
        if not self.exists():
            return no_rows(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Append rows, filling missing columns with null."""
        conform_to_schema(rows, self.schema).write.parquet(self.path, mode="append")


@dataclass(frozen=True)
class Table:
    """A partitioned table that supports replacing rows by key. Every change is an atomic commit (see `commits`).

    The partition column holds a date, a number or a simple string. Tables are not partitioned by client, as that
    would create one file per client per day.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str
    # Audit columns that only record when a row was loaded. They are ignored when comparing rows.
    stamps: tuple[str, ...] = ()

    def current(self) -> Commit:
        """Return the latest commit. A plain partitioned table is migrated by copying its data into a first commit."""
        commit = Commit.load(self.spark, self.path)
        if commit.number or not any(
            "=" in name for name in list_folder(self.spark, self.path)
        ):
            return commit
        legacy_rows = self.spark.read.option("mergeSchema", True).parquet(self.path)
        if _PLACEHOLDER in legacy_rows.columns:
            legacy_rows = legacy_rows.filter(col(_PLACEHOLDER).isNull()).drop(
                _PLACEHOLDER
            )
        _TableUpdate(self, [commit]).write(_with_default_table_number(legacy_rows))
        return Commit.load(self.spark, self.path)

    def exists(self) -> bool:
        return self.current().number > 0

    def read(self) -> DataFrame:
        """Read the current snapshot, which later writes do not affect. It is empty if the table does not exist yet."""
        return self.current().read(self.schema).select(*self.schema.names)

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that occur in `rows`. Files in other partitions are not listed."""
        update = _TableUpdate(self, [self.current()])
        return update.stored(
            update.stored_partitions_of(_with_default_table_number(rows))
        ).select(*self.schema.names)

    def append(self, rows: DataFrame) -> None:
        _TableUpdate(self, [self.current()]).write(_with_default_table_number(rows))

    def replace(self, rows: DataFrame, scope: DataFrame) -> None:
        """Overwrite the keys in `scope` with the distinct `rows`, leaving other keys unchanged.

        The columns of `scope` form the key; a key with no new rows is deleted. A partition is rewritten only if an
        existing row must be removed, so loading new days only appends, and reloading an unchanged day is a no-op.
        Both arguments are evaluated more than once.
        """
        replace_in_tables(
            [self], _with_default_table_number(rows), _with_default_table_number(scope)
        )

    def refresh(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Overwrite the keys that occur in `rows`, evaluating `rows` only once."""
        with scratch_scope():
            if self.exists():
                rows = materialize(rows, "refresh")
            self.replace(rows, rows.select(*keys).distinct())

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions that occur in `rows` with `merge_fn(existing_rows, rows)`."""
        update = _TableUpdate(self, [self.current()])
        if update.partitions:
            rows.persist()
        try:
            affected_partitions = update.stored_partitions_of(
                _with_default_table_number(rows)
            )
            merged = merge_fn(
                update.stored(affected_partitions).select(*self.schema.names), rows
            )
            update.write(
                _with_default_table_number(merged.select(*self.schema.names)),
                affected_partitions,
            )
        finally:
            rows.unpersist()

    def upsert_newer(
        self, rows: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
    ) -> None:
        """Upsert rows by key, keeping the existing rows if they have a later version.

        Each key is expected to have few rows, and the key must determine the partition.
        """
        newest_first = Window.partitionBy(*keys).orderBy(
            *(desc(name) for name in (*version_columns, "is_new"))
        )

        def keep_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            combined = union_by_name(
                [existing, incoming.withColumn("is_new", lit(True))]
            )
            return combined.withColumn("age", rank().over(newest_first)).filter(
                col("age") == 1
            )

        self.merge(rows.select(*self.schema.names), keep_latest)


def _with_default_table_number(rows: DataFrame) -> DataFrame:
    return rows.withColumn(TABLE_NUMBER, lit(0))


def replace_in_tables(
    tables: Sequence[Table], rows: DataFrame, scope: DataFrame
) -> None:
    """Apply `Table.replace` to tables with the same schema and partitioning, using as many Spark jobs as for one.

    `rows` and `scope` have a TABLE_NUMBER column, which is an index into `tables`. Each table is committed
    atomically, one after another.
    """
    template = tables[0]
    update = _TableUpdate(template, [table.current() for table in tables])
    candidate_partitions = (
        update.stored_partitions_of(scope)
        if template.partition_by in scope.columns
        else update.partitions
    )
    if not candidate_partitions:
        update.write(rows)
        return

    def read_existing(partitions: Collection[_Partition], in_scope: bool) -> DataFrame:
        # Avoid a semi-join, which Spark would execute separately for each table.
        keys = scope.distinct().withColumn(_IN_SCOPE, lit(True))
        flagged = null_safe_join(update.stored(partitions), keys, scope.columns, "left")
        return flagged.filter(col(_IN_SCOPE).isNotNull() == in_scope).drop(_IN_SCOPE)

    compare_columns = [
        TABLE_NUMBER,
        *(name for name in template.schema.names if name not in template.stamps),
    ]
    existing = read_existing(candidate_partitions, in_scope=True).select(
        *compare_columns
    )
    stale_partitions = update.stored_partitions_of(
        existing.exceptAll(rows.select(*compare_columns))
    )
    to_write = [
        null_safe_join(
            rows.filter(~update.is_in(stale_partitions)),
            existing,
            compare_columns,
            "left_anti",
        )
    ]
    if stale_partitions:
        to_write += [
            rows.filter(update.is_in(stale_partitions)),
            read_existing(stale_partitions, in_scope=False),
        ]
    update.write(union_by_name(to_write), stale_partitions)


@dataclass(frozen=True)
class _TableUpdate:
    """An update to tables that share the schema and partitioning of `shape`, starting from a base commit of each."""

    shape: Table
    commits: Sequence[Commit]

    @property
    def partitions(self) -> set[_Partition]:
        return {
            (number, name)
            for number, commit in enumerate(self.commits)
            for name in commit.versions
        }

    def stored_partitions_of(self, rows: DataFrame) -> set[_Partition]:
        if not self.partitions:
            return set()
        input_partitions = (
            rows.select(TABLE_NUMBER, self._partition_name()).distinct().collect()
        )
        return self.partitions.intersection(map(tuple, input_partitions))

    def is_in(self, partitions: Collection[_Partition]) -> Column:
        partition_ids = [f"{number}/{name}" for number, name in partitions]
        return concat_ws("/", TABLE_NUMBER, self._partition_name()).isin(partition_ids)

    def stored(self, partitions: Collection[_Partition]) -> DataFrame:
        """Read the given partitions, including columns that exist only in earlier schemas of their table."""
        dfs = [
            commit.read(
                merge_schemas(self.shape.schema, commit.schema), names
            ).withColumn(TABLE_NUMBER, lit(number))
            for number, commit in enumerate(self.commits)
            if (names := _get_partition_names(number, partitions))
        ]
        return union_by_name(
            dfs
            or [
                _with_default_table_number(no_rows(self.shape.spark, self.shape.schema))
            ]
        )

    def write(self, rows: DataFrame, overwritten: Collection[_Partition] = ()) -> None:
        """Write `rows` as a new data version of each table and commit it, replacing the `overwritten` partitions."""
        logger.info(
            "writing to %s and %d more tables of its shape",
            self.shape.path,
            len(self.commits) - 1,
        )
        version = f"v{uuid.uuid4().hex}"
        to_compact = set()
        self._store(rows, version)
        # Legacy columns from one table must not leak into the schemas of the others.
        schema = (
            rows.drop(TABLE_NUMBER).schema
            if len(self.commits) == 1
            else self.shape.schema
        )
        commits = [
            commit.succeed(version, schema, _get_partition_names(n, overwritten))
            for n, commit in enumerate(self.commits)
        ]
        for number, commit in enumerate(commits):
            to_compact.update(
                (number, name)
                for name, versions in commit.versions.items()
                if len(versions) > MAX_VERSIONS
            )
        if to_compact:
            compaction = _TableUpdate(self.shape, commits)
            compaction.write(compaction.stored(to_compact), to_compact)

    def _store(self, rows: DataFrame, version: str) -> None:
        def write_partitioned(
            df: DataFrame, folder: str, *partition_columns: str
        ) -> None:
            # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
            df.hint("rebalance", *partition_columns).write.partitionBy(
                *partition_columns
            ).parquet(folder, mode="append")

        if len(self.commits) == 1:
            write_partitioned(
                rows.drop(TABLE_NUMBER),
                self.commits[0].version_folder(version),
                self.shape.partition_by,
            )
            return
        with scratch_scope():
            staging_folder = create_scratch_folder(
                self.shape.spark, "tables", parent=f"{self.shape.path}/{DATA}"
            )
            write_partitioned(
                rows, staging_folder, TABLE_NUMBER, self.shape.partition_by
            )
            staged_names = list_folder(self.shape.spark, staging_folder)
            for number, commit in enumerate(self.commits):
                if (name := f"{TABLE_NUMBER}={number}") in staged_names:
                    move(
                        self.shape.spark,
                        f"{staging_folder}/{name}",
                        commit.version_folder(version),
                    )

    def _partition_name(self) -> Column:
        value = coalesce(
            col(self.shape.partition_by).cast("string"), lit(_NULL_PARTITION)
        )
        return concat(lit(f"{self.shape.partition_by}="), value)


def _get_partition_names(
    table_number: int, partitions: Collection[_Partition]
) -> set[str]:
    return {name for number, name in partitions if number == table_number}
