"""A merge-on-read table that streams append to, so write cost scales with batch size rather than table size."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitetally.operators.rows import conform_to_schema, no_rows
from sitetally.scratch import make_folder, list_folder

# After this many parts, the next batch compacts the table into a full snapshot.
MAX_PARTS = 100
_INCREMENT, _SNAPSHOT = "increment", "snapshot"


@dataclass(frozen=True)
class IncrementalTable:
    """A table read by applying `combine` to the latest snapshot and all later increments.

    Each batch writes a new directory under `parts`, then a commit marker with the same name under `complete`. Data
    files are immutable, so a crash at any point loses no data, and committed batches are skipped on replay. Parts
    older than the latest snapshot are no longer read and may be expired.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]

    def add(self, rows: DataFrame, batch_id: int) -> None:
        parts = self._live_parts()
        part_type = _INCREMENT
        rows = conform_to_schema(rows, self.schema)
        if parts and int(parts[-1].partition("-")[0]) >= batch_id:
            return
        if len(parts) >= MAX_PARTS:
            part_type = _SNAPSHOT
            rows = self.combine(self._read(parts).unionByName(rows))
        part_name = f"{batch_id:020}-{part_type}-{uuid.uuid4().hex}"
        rows.hint("rebalance").write.parquet(f"{self.path}/parts/{part_name}")
        make_folder(self.spark, f"{self.path}/complete/{part_name}")

    def read(self) -> DataFrame:
        return self.combine(self._read(self._live_parts())).select(*self.schema.names)

    def _live_parts(self) -> list[str]:
        parts = sorted(list_folder(self.spark, f"{self.path}/complete"))
        return parts[
            max(
                (index for index, name in enumerate(parts) if _SNAPSHOT in name),
                default=0,
            ) :
        ]

    def _read(self, parts: list[str]) -> DataFrame:
        if not parts:
            return no_rows(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/parts/{name}" for name in parts)
        )
