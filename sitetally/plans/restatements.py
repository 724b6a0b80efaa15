"""Maintain the latest version of each day's search data, for services that restate days long after they were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, nullif, when
from pyspark.sql.types import StructType

from sitetally.operators.flatten import clean_search_rows
from sitetally.operators.pulls import SEARCH
from sitetally.parallel import run_concurrently
from sitetally.plans.ledger import current_ledger
from sitetally.plans.loading import select_pulls
from sitetally.scratch import materialize
from sitetally.sources.inputs import Inputs
from sitetally.sources.tables import AppendOnlyTable, Table

_DAY_KEYS = ("client_id", "date")
_VERSION_SCHEMA = "client_id bigint, date date, pull_id bigint"
_PAGES_SCHEMA = "client_id bigint, date date, pagepath string"
_ROWS_SCHEMA = f"{_VERSION_SCHEMA}, pagepath string, clicks bigint, impressions bigint, ctr double, position double, change string"


def _find_new_pulls(answers: DataFrame, merged_pulls: DataFrame) -> DataFrame:
    """Return the dated pulls that are newer than their day's `stored` pull id, which is null for a new day."""
    stored_id = col("stored")
    return (
        answers.withColumnRenamed("report_date", "date")
        .join(
            merged_pulls.groupBy(*_DAY_KEYS).agg(F.max("pull_id").alias("stored")),
            list(_DAY_KEYS),
            "left",
        )
        .filter(
            col("date").isNotNull()
            & (stored_id.isNull() | (col("pull_id") > stored_id))
        )
    )


def _select_versions_to_write(complete: DataFrame) -> DataFrame:
    """Select each day's first complete pull if the day is not yet `stored`, and its latest if that `restates` the day."""
    initial_id = when(col("stored").isNull(), F.min("pull_id"))
    versions = create_map(
        lit(False), initial_id, lit(True), nullif(F.max("pull_id"), initial_id)
    )
    days = complete.groupBy(*_DAY_KEYS, "stored").agg(versions.alias("versions"))
    return days.select(*_DAY_KEYS, explode("versions").alias("restates", "pull_id"))


def _apply_restatements(
    table: Table, first_pages: Table, rows: DataFrame, days: DataFrame
) -> None:
    original_pages = first_pages.read_partitions_of(days).withColumn(
        "change", lit("updated")
    )
    changes = rows.join(original_pages, first_pages.schema.names, "left").fillna(
        {"change": "added"}
    )
    table.replace(materialize(changes.select(*table.schema.names), "restated"), days)


def merge_restatements(inputs: Inputs, output: str) -> Table:
    """Maintain a table with the latest version of every client-day that has a complete pull, ignoring load watermarks.

    A new day is published from its first pull, and that version's pages are recorded in `search_first_pages`. A later
    pull overwrites the whole day, with `change` marking each page as `updated` or `added` relative to the first
    version; days with a single version are marked `kept`. Like watermarks, the merged pulls are checkpointed last and
    are not reprocessed.
    """
    table = Table(
        inputs.spark,
        f"{output}/search_versions",
        StructType.fromDDL(_ROWS_SCHEMA),
        "date",
    )
    first_pages = Table(
        inputs.spark,
        f"{output}/search_first_pages",
        StructType.fromDDL(_PAGES_SCHEMA),
        "date",
    )
    checkpoint = AppendOnlyTable(
        inputs.spark,
        f"{output}/marks/search_versions",
        StructType.fromDDL(_VERSION_SCHEMA),
    )
    new_pulls = _find_new_pulls(
        current_ledger(inputs, output, SEARCH).answers(), checkpoint.read()
    )
    selected = select_pulls(new_pulls, _select_versions_to_write, inputs)
    staged = selected.stage(
        clean_search_rows(selected.bodies(*_DAY_KEYS, "pull_id", "restates")),
        "search-versions",
    )

    first_versions = (
        staged.filter("NOT restates").drop("restates").withColumn("change", lit("kept"))
    )
    new_days = selected.pulls.filter("NOT restates").select(*_DAY_KEYS)
    run_concurrently(
        inputs.spark,
        [
            lambda: table.replace(first_versions, new_days),
            lambda: first_pages.replace(
                first_versions.select(*first_pages.schema.names).distinct(), new_days
            ),
        ],
    )
    _apply_restatements(
        table,
        first_pages,
        staged.filter("restates"),
        selected.pulls.filter("restates").select(*_DAY_KEYS),
    )
    checkpoint.append(selected.pulls)
    return table
