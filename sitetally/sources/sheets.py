"""Read manually maintained spreadsheets and export reports as CSV files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

LOCATION_COLUMNS = (
    "location_id",
    "hotel_name",
    "city",
    "state",
    "country",
    "primary_category",
    "city_id",
)

# Follow spreadsheet conventions: escape quotes by doubling them, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_location_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the first seven columns of CSV files by position, skipping each file's header row.

    Empty cells and unparseable IDs become null. Values may contain line breaks, so each file is read by a single
    task. Split a large sheet into multiple files to read it in parallel.
    """
    schema = ", ".join(
        f"{name} {'bigint' if name == 'location_id' else 'string'}"
        for name in LOCATION_COLUMNS
    )
    return spark.read.schema(schema).options(multiLine=True, **_CSV_OPTIONS).csv(path)


def write_sheet(
    df: DataFrame, path: str, headers: Mapping[str, str], folder_per: Sequence[str] = ()
) -> None:
    """Write the columns in `headers` as CSV under their mapped names, optionally partitioned by `folder_per`.

    Fails if the path already exists.
    """
    columns = [col(name).alias(header) for name, header in headers.items()]
    df.select(*folder_per, *columns).write.options(**_CSV_OPTIONS).partitionBy(
        *folder_per
    ).csv(path)
