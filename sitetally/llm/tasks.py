"""Helpers for running NumPy code over DataFrame rows in size-bounded Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitetally.llm.arrays import batch_slices
from sitetally.llm.documents import sanitized_text, with_struct_fields

SLICE_BYTES = 1 << 20
STRIPE_VALUES = 4096
# Fixed memory overhead per row, even when its text is empty.
_ROW_BYTES = 64

BatchColumns = Sequence[np.ndarray | pa.Array | list]


def slices(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `limit` bytes of a string or binary column. Rows are never split."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        for row_slice in batch_slices(row_sizes, limit):
            yield batch[row_slice]


def _to_record_batch(columns: BatchColumns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(column: Any, data_type: pa.DataType) -> pa.Array:
        if isinstance(column, np.ndarray) and column.dtype == np.uint64:
            column = column.view(np.int64)
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(*pair) for pair in zip(columns, schema.types, strict=True)],
        schema=schema,
    )


def map_batches(
    rows: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterable[BatchColumns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a `step` that yields columns in `schema` order. NumPy uint64 is reinterpreted as int64."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in step(batches)
        ),
        schema,
    )


def map_slices(
    rows: DataFrame,
    step: Callable[[pa.RecordBatch], BatchColumns],
    schema: str,
    column: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `step` to each slice of about `limit` bytes and return the resulting rows."""
    return map_batches(
        rows, lambda batches: map(step, slices(batches, column, limit)), schema
    )


def with_text_columns(
    documents: DataFrame,
    step: Callable[[pa.Array], BatchColumns],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns that `step` computes from the text. Only the text is sent to Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute(texts: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch([texts], ["text"])], "text", limit)
        table = pa.Table.from_batches(
            [_to_record_batch(step(batch["text"]), arrow_schema) for batch in batches],
            arrow_schema,
        )
        return table.to_struct_array().combine_chunks()

    # Mark the UDF nondeterministic so that Spark does not duplicate the call in every filter on its result.
    compute_udf = arrow_udf(compute, schema).asNondeterministic()
    return with_struct_fields(documents, compute_udf(sanitized_text()))


def summed(
    rows: DataFrame,
    partial_sum: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the element-wise sum of the fixed-`shape` arrays that `partial_sum` computes for each partition.

    The arrays are split into stripes and reduced on the executors, so the driver collects only one array's worth
    of data regardless of the number of partitions.
    """
    schema = "stripe long, sums binary"

    def split_into_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        values = partial_sum(batches).astype(np.float64).ravel()
        starts = [
            start
            for start in range(0, len(values), STRIPE_VALUES)
            if values[start:][:STRIPE_VALUES].any()
        ]
        yield starts, [values[start:][:STRIPE_VALUES].tobytes() for start in starts]

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        stripes: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, sums in zip(batch["stripe"].to_pylist(), batch["sums"]):
                stripes[start] = stripes.get(start, 0) + np.frombuffer(sums.as_buffer())
        yield list(stripes), [sums.tobytes() for sums in stripes.values()]

    total = np.zeros(shape).ravel()
    for start, sums in map_batches(
        map_batches(rows, split_into_stripes, schema).repartition("stripe"),
        sum_stripes,
        schema,
    ).collect():
        total[start : start + STRIPE_VALUES] = np.frombuffer(sums)
    return total.reshape(shape)


class _PickleByValue:
    """Serializes the wrapped object with its class definition, so executors do not need the package installed."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def once_per_worker(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker reuses its copy, including any caches, across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
