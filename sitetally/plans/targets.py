"""Read and write a job's target tables in batches, since its registry may list any number of them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_position, col, lit

from sitetally.naming import TABLE_NUMBER
from sitetally.operators.joins import union_by_name
from sitetally.parallel import run_concurrently
from sitetally.plans.store import JobStore, with_table_name
from sitetally.scratch import materialize
from sitetally.sources.tables import Table, replace_in_tables

# Maximum number of table definitions collected and planned per batch.
GROUP_TABLES = 200


def _collect_next_batch(definitions: DataFrame, name: str | None) -> list[Row]:
    remaining = (
        definitions
        if name is None
        else definitions.filter(col("sql_table_name") > name)
    )
    return remaining.orderBy("sql_table_name").limit(GROUP_TABLES).collect()


def iter_definition_batches(
    definitions: DataFrame, first: list[Row] | None = None
) -> Iterator[list[Row]]:
    """Yield definitions (one per `sql_table_name`) in bounded batches. Always yields at least one, possibly empty."""
    batch = _collect_next_batch(definitions, None) if first is None else first
    yield batch
    if len(batch) == GROUP_TABLES:
        definitions = materialize(definitions, "definitions")
        while batch := _collect_next_batch(definitions, batch[-1].sql_table_name):
            yield batch


def union_batch_results(results: Iterable[DataFrame]) -> DataFrame:
    """Union the per-batch results. All but the first are materialized, so that no query plan spans multiple batches."""
    return union_by_name(
        materialize(df, "table-group") if index else df
        for index, df in enumerate(results)
    )


@dataclass(frozen=True)
class TargetTables:
    """The target tables that staged rows are routed to by `sql_table_name`."""

    store: JobStore
    # One row per table.
    definitions: DataFrame
    staged: DataFrame
    # The `sql_table_name` and key of all data that the staged rows overwrite.
    scope: DataFrame
    partition_by: str
    # Given a table definition, return SQL expressions mapping the staged schema to the table schema, and the reverse.
    table_columns: Callable[[Row], Sequence[str]]
    staged_columns: Callable[[Row], Sequence[str]] = lambda _: ["*"]

    def __getitem__(self, name: str) -> Table:
        definition = self.definitions.filter(col("sql_table_name") == name).first()
        if definition is None:
            raise KeyError(name)
        return self._tables([definition])[0]

    def publish(self) -> None:
        """Write the staged rows to their target tables, using one write per group of tables with the same schema.

        Tables with no keys in scope are skipped.
        """
        for batch in self._groups():
            schema_groups = self._by_shape(
                target for target in batch if target.in_scope
            )
            run_concurrently(
                self.store.spark,
                (
                    partial(self._publish, schema_group)
                    for schema_group in schema_groups
                ),
            )

    def read(self) -> DataFrame:
        """Read all target tables as one DataFrame with the staged schema."""

        def read_batch(batch: list[Row]) -> DataFrame:
            schema_groups = self._by_shape(
                target
                for target in batch
                if self.store.has_table(target.sql_table_name)
            )
            dfs = run_concurrently(
                self.store.spark,
                (partial(self._read, schema_group) for schema_group in schema_groups),
            )
            return union_by_name([self.staged.limit(0), *dfs])

        return union_batch_results(map(read_batch, self._groups()))

    def _groups(self) -> Iterator[list[Row]]:
        return iter_definition_batches(self._flagged, self._first_group)

    @cached_property
    def _flagged(self) -> DataFrame:
        in_scope = self.scope.groupBy("sql_table_name").agg(lit(True).alias("in_scope"))
        return self.definitions.join(in_scope, "sql_table_name", "left")

    @cached_property
    def _first_group(self) -> list[Row]:
        return _collect_next_batch(self._flagged, None)

    def _by_shape(self, definitions: Iterable[Row]) -> Iterable[list[Row]]:
        schema_groups = defaultdict(list)
        for definition in definitions:
            schema_groups[tuple(self.table_columns(definition))].append(definition)
        return schema_groups.values()

    def _tables(self, schema_group: Sequence[Row]) -> list[Table]:
        schema = self.staged.selectExpr(*self.table_columns(schema_group[0])).schema
        return [
            self.store.table(definition.sql_table_name, schema, self.partition_by)
            for definition in schema_group
        ]

    def _publish(self, schema_group: Sequence[Row]) -> None:
        table_names = [definition.sql_table_name for definition in schema_group]
        name_col = col("sql_table_name")
        is_target = name_col.isin(table_names)
        table_index = (array_position(lit(table_names), name_col) - 1).cast("int")
        rows, scope = (
            df.filter(is_target).withColumn(TABLE_NUMBER, table_index)
            for df in (self.staged, self.scope)
        )
        projected = rows.selectExpr(TABLE_NUMBER, *self.table_columns(schema_group[0]))
        replace_in_tables(
            self._tables(schema_group), projected, scope.drop("sql_table_name")
        )

    def _read(self, schema_group: Sequence[Row]) -> DataFrame:
        columns = self.staged_columns(schema_group[0])
        return union_by_name(
            with_table_name(
                table.read().selectExpr(*columns), definition.sql_table_name
            )
            for definition, table in zip(schema_group, self._tables(schema_group))
        )
