"""Locate and read the jobs' input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitetally.operators.rows import conform_to_schema, no_rows
from sitetally.scratch import exists, list_folder
from sitetally.sources.schemas import INPUT_SCHEMAS

# Partition column for new response archives. It is not part of the declared schema.
FETCH_DATE = "fetch_date"


@dataclass(frozen=True)
class Inputs:
    """The input tables, each stored as a Parquet file or folder at `<folder>/<table>.parquet`.

    To use a table stored elsewhere, such as a registry in a database, pass it as a DataFrame in `overrides`.
    """

    spark: SparkSession
    folder: str
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, table: str) -> DataFrame:
        schema = StructType.fromDDL(INPUT_SCHEMAS[table])
        if table in self.overrides:
            return conform_to_schema(self.overrides[table], schema)
        reader = self.spark.read.schema(schema)
        path = self.path_of(table)
        if table == "report_responses" and any(
            name.startswith(FETCH_DATE) for name in list_folder(self.spark, path)
        ):
            # Without this, Spark would skip unpartitioned files next to the date partitions.
            reader = reader.option("recursiveFileLookup", True)
        return reader.parquet(path).select(*schema.names)

    def or_empty(self, table: str) -> DataFrame:
        """Read a table that fetch jobs append to, returning an empty DataFrame if it does not exist yet."""
        if table in self.overrides or exists(self.spark, self.path_of(table)):
            return self[table]
        return no_rows(self.spark, StructType.fromDDL(INPUT_SCHEMAS[table]))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's folder as a file stream, oldest files first."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self.path_of(table))

    def path_of(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
