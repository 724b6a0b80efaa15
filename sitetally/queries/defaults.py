"""Default values for query arguments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from sitetally.scratch import create_scratch_folder

# A fixed date keeps results reproducible. Scheduled runs pass their own, and the command line requires it.
RUN_DATE = date(2021, 2, 3)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise create an empty scratch folder that lasts until the application ends."""
    return output or create_scratch_folder(spark, "output")
