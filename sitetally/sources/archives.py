"""Append fetched rows to an input table, preserving its partition layout so that existing rows stay readable."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sitetally.functions.dates import utc_date
from sitetally.scratch import is_file, list_folder
from sitetally.sources.inputs import FETCH_DATE, Inputs

# Scans skip data at Parquet page granularity. Rows with response bodies are so wide that a single page at the
# default limit of 20,000 rows can span an entire file.
PAGE_ROWS = 1_000


@dataclass(frozen=True)
class ArchiveTable:
    """An input table's folder and partition columns."""

    inputs: Inputs
    table: str
    partition_by: tuple[str, ...]

    @classmethod
    def open(
        cls, inputs: Inputs, table: str, if_new: tuple[str, ...] = ()
    ) -> ArchiveTable:
        """Detect the existing partition layout, since Spark cannot read mixed layouts. Call before any remote call."""
        folder, partition_columns = inputs.path_of(table), []
        if is_file(inputs.spark, folder):
            raise ValueError(
                f"{folder} is a single file; move it into a folder of that name so that rows can be added"
            )
        while names := sorted(
            name
            for name in list_folder(inputs.spark, folder)
            if not name.startswith(("_", "."))
        ):
            partition_dir = next((name for name in names if "=" in name), None)
            if partition_dir is None:
                return cls(inputs, table, tuple(partition_columns))
            folder = f"{folder}/{partition_dir}"
            partition_columns.append(partition_dir.partition("=")[0])
        return cls(inputs, table, tuple(partition_columns) or if_new)

    def read(self) -> DataFrame:
        return self.inputs.or_empty(self.table)

    def append(self, df: DataFrame, sort_by: Sequence[str] = ()) -> None:
        """Append rows, sorting each file by `sort_by` to enable data skipping in later scans that filter by ID."""
        if FETCH_DATE in self.partition_by:
            df = df.withColumn(FETCH_DATE, utc_date("fetched_at"))
        df = df.hint("rebalance", *self.partition_by)
        if sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *sort_by)
        writer = df.write.option("parquet.page.row.count.limit", PAGE_ROWS).partitionBy(
            *self.partition_by
        )
        writer.parquet(self.inputs.path_of(self.table), mode="append")
