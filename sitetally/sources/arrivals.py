"""Incrementally read the files added to an input table since a job's last run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from sitetally.scratch import exists
from sitetally.sources.inputs import Inputs
from sitetally.sources.tables import AppendOnlyTable

FILES_AT_ONCE = 20_000
_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def process_new_files(
    inputs: Inputs,
    table: str,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame], None],
) -> None:
    """Call `process_batch` on the rows of unprocessed files, oldest first, then record the files in `checkpoint_path`.

    Files are identified by path, size and modification time, so a replaced or moved file is reprocessed, as is any
    file in an interrupted batch. `process_batch` must therefore be idempotent and ignore rows it has already seen.
    A table overridden with a DataFrame has no files to track and is processed in full on every call.
    """
    if table in inputs.overrides:
        process_batch(inputs[table])
        return
    if not exists(inputs.spark, inputs.path_of(table)):
        return
    processed_files = AppendOnlyTable(
        inputs.spark, checkpoint_path, StructType.fromDDL("file_id bigint")
    )
    files_df = (
        inputs.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(inputs.path_of(table))
    )
    # Load the table after listing the files, so that it includes every listed file.
    source_df = inputs[table]
    while True:
        new_files_df = files_df.selectExpr(
            "modificationTime", f"{_FILE_ID} AS file_id"
        ).join(processed_files.read(), "file_id", "left_anti")
        file_ids = [
            f"{row.file_id}L"
            for row in new_files_df.orderBy("modificationTime")
            .limit(FILES_AT_ONCE)
            .collect()
        ]
        if file_ids:
            # Spark prunes its file list using filters on file metadata, so other files are never opened.
            process_batch(
                source_df.filter(expr(f"{_FILE_ID} IN ({', '.join(file_ids)})"))
            )
            processed_files.append(
                inputs.spark.sql(
                    f"SELECT explode(array({', '.join(file_ids)})) AS file_id"
                )
            )
        if len(file_ids) < FILES_AT_ONCE:
            return
