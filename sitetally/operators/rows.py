"""Common DataFrame transformations shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType


def deduplicate_by_id(
    df: DataFrame, id_column: str, *columns: Column | str
) -> DataFrame:
    """Select the ID and the given columns, and drop duplicate rows.

    Rows with the same ID are exact duplicates, so only the requested columns need to be shuffled. Each task
    deduplicates locally before the shuffle, so a heavily duplicated row does not cause skew.
    """
    return df.select(id_column, *columns).distinct()


def latest(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Return the `values` columns of the latest row per key according to `order_by`, preserving nulls.

    Uses an aggregate instead of a window, so each task shuffles at most one row per key.
    """
    latest_row = max_by(struct(*values), struct(*order_by)).alias("last_row")
    return df.groupBy(*keys).agg(latest_row).select("*", "last_row.*").drop("last_row")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition across all shuffle partitions, to parallelize compute-heavy work on small inputs."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Hash the keys to a deterministic bucket ID in the range [0, `num_buckets`)."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match the schema, filling missing columns with null."""
    source_types = {field.name: field.dataType for field in df.schema}
    mismatched_fields = (
        field
        for field in schema
        if source_types.get(field.name, field.dataType) != field.dataType
    )
    casts = {
        field.name: col(field.name).cast(field.dataType) for field in mismatched_fields
    }
    return (df.withColumns(casts) if casts else df).to(schema.toNullable())


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty and can prune from the query plan."""
    return conform_to_schema(spark.range(0).limit(0).select(), schema)


def add_lineage_columns(df: DataFrame, run_date: date) -> DataFrame:
    """Move `client_id` to the front and add the `input_type` and `time_stamp` lineage columns after it."""
    other_columns = [name for name in df.columns if name != "client_id"]
    return df.select(
        "client_id",
        lit("auto").alias("input_type"),
        lit(run_date).alias("time_stamp"),
        *other_columns,
    )
