"""Load rank report specs stored as JSON files alongside the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, substring_index

from sitetally.operators.joins import join_lookup


def load_spec_files(rank_registry: DataFrame, folder: str) -> DataFrame:
    """Set each entry's `spec_json` to the contents of its `json_file_name`, if that file exists in `folder`."""
    files = rank_registry.sparkSession.read.format("binaryFile").load(folder)
    specs = files.select(
        substring_index("path", "/", -1).alias("json_file_name"),
        col("content").cast("string").alias("file_text"),
    )
    return (
        join_lookup(rank_registry, specs, ["json_file_name"], "left")
        .withColumn("spec_json", coalesce("file_text", "spec_json"))
        .select(*rank_registry.columns)
    )
