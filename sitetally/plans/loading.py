"""Steps shared by the search, traffic and rank loads.

The response archive is far larger than what a single run needs, so each load selects its pulls and pages from the
ledger and reads only those response bodies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, datediff, lit, when

from sitetally.operators.pruning import (
    date_on_or_after,
    prune_to_pending_rows,
    prune_by_client_start,
)
from sitetally.operators.pulls import filter_by_feed
from sitetally.operators.registry import DAILY_ENTRY_KEYS, is_pending
from sitetally.parallel import run_concurrently
from sitetally.plans.ledger import PullLedger
from sitetally.plans.store import (
    COMPLETE,
    ERROR,
    advance_watermarks,
    build_error_audit_rows,
)
from sitetally.scratch import materialize
from sitetally.sources.inputs import Inputs

_RESPONSE_KEYS = ["pull_id", "response_id"]
_PAGE_COLUMNS = (
    "pull_id",
    "start_row",
    "row_count",
    "response_id",
    "response_client_id",
    "is_first",
    "is_page",
)


class SelectedPulls(NamedTuple):
    """The complete pulls selected for a job to read."""

    # The pulls' rows from `PullLedger.answers`, plus the columns added during selection.
    answers: DataFrame
    # The archive, pruned to the subset that contains their pages.
    responses: DataFrame

    @property
    def pulls(self) -> DataFrame:
        """One row per pull, including empty pulls."""
        return self.answers.filter("is_first")

    @property
    def pages(self) -> DataFrame:
        """One row per non-empty page."""
        return self.answers.filter("is_page AND row_count > 0")

    def in_feed(self, feed: str) -> SelectedPulls:
        """Filter the responses to the ledger's feed, to avoid reading or shuffling the bodies of other feeds."""
        return self._replace(responses=filter_by_feed(self.responses, feed))

    def bodies(self, *columns: str) -> DataFrame:
        """Return the given columns and the `body` of each page, without deduplicating archived responses.

        Bodies are too large to group by, and every load deduplicates the parsed rows anyway.
        """
        return (
            self.responses.select(*_RESPONSE_KEYS, "body")
            .join(self.pages, _RESPONSE_KEYS)
            .select(*columns, "body")
        )

    def stage(
        self, df: DataFrame, label: str, partition_by: str | None = None
    ) -> DataFrame:
        """Materialize rows parsed from `bodies`. A page missing from the archive raises rather than loading as empty."""
        missing_pages = self.pages.join(
            self.responses.select(*_RESPONSE_KEYS), _RESPONSE_KEYS, "left_anti"
        ).select("pull_id")
        materialize_rows = partial(materialize, df, label, partition_by)
        staged, missing_page = run_concurrently(
            df.sparkSession, [materialize_rows, missing_pages.first]
        )
        if missing_page:
            hint = "restore them, or run `sitetally forget-lost` and fetch again"
            raise LookupError(
                f"pages of pull {missing_page.pull_id} are no longer archived; {hint}"
            )
        return staged


def select_pulls(
    candidates: DataFrame, selector: Callable[[DataFrame], DataFrame], inputs: Inputs
) -> SelectedPulls:
    """Filter candidate ledger `answers` to the pulls returned by `selector`, which receives one row per pull.

    Pull ids increase over time, so the archive scan can skip each client's rows before its earliest selected pull.
    """
    answers = materialize(
        candidates.select(*_PAGE_COLUMNS).join(
            selector(candidates.filter("is_first")), "pull_id"
        ),
        "chosen",
    )
    pull_id = col("pull_id")
    required_pulls = answers.filter("is_page").selectExpr(
        "response_client_id AS client_id", "pull_id"
    )
    archive = inputs.or_empty("report_responses")
    return SelectedPulls(
        answers,
        prune_by_client_start(
            archive, required_pulls, pull_id, lambda min_id: pull_id >= min_id
        ),
    )


def select_daily_pulls(
    entries: DataFrame,
    join_keys: Sequence[str],
    ledger: PullLedger,
    inputs: Inputs,
    run_date: date,
    devices: Sequence[str] = (),
) -> SelectedPulls:
    """Select the latest complete pull per entry, pending `date` and `device`, with the entry's columns.

    Pulls are matched to entries on `join_keys`. Selection stops at an entry's first pending day that lacks a pull for
    any device, so its table never has a gap before the watermark. If `devices` is empty, only pulls without a device
    filter are considered.
    """

    def select_latest_until_first_gap(complete_pulls: DataFrame) -> DataFrame:
        daily_pulls = complete_pulls.groupBy(*entries.columns, "date", "device").agg(
            F.max("pull_id").alias("pull_id")
        )
        running_count = count("*").over(
            Window.partitionBy(*DAILY_ENTRY_KEYS).orderBy("date")
        )
        is_contiguous = running_count == datediff("date", "mark") * max(
            len(set(devices)), 1
        )
        return (
            daily_pulls.withColumn("no_gap", is_contiguous)
            .filter("no_gap")
            .drop("no_gap")
        )

    pruned = prune_to_pending_rows(
        ledger.answers(),
        entries,
        date_add("mark", 1),
        run_date,
        date_on_or_after("report_date"),
    )
    device_filter = col("device").isin(*devices) if devices else col("device").isNull()
    answers = pruned.filter(device_filter).selectExpr(
        *join_keys, "report_date AS date", "device", *_PAGE_COLUMNS
    )
    pending = answers.join(entries, list(join_keys)).filter(
        is_pending(col("date"), run_date)
    )
    return select_pulls(pending, select_latest_until_first_gap, inputs)


def daily_outcome(
    entries: DataFrame, days: DataFrame, counts: DataFrame, run_date: date
) -> DataFrame:
    """Compute and materialize each entry's `status`, `error_date`, `detail`, `days_loaded`, `rows_loaded` and `new_mark`.

    `entries` may have two optional columns: `cannot_start`, the reason an entry fails before loading any day, and
    `cannot_pull`, the reason it has no pulls. A failed entry's watermark does not advance, even if its earlier days
    were published.
    """
    entries = entries.withColumns(
        dict.fromkeys({"cannot_start", "cannot_pull"} - set(entries.columns), lit(None))
    )
    day_counts = days.groupBy(*DAILY_ENTRY_KEYS).agg(count("*").alias("days_loaded"))
    next_day = date_add("mark", col("days_loaded").cast("int") + 1)
    start_error = when(col("mark").isNull(), "bad_mark").otherwise(col("cannot_start"))
    has_error = col("error_date").isNotNull()
    outcome = (
        advance_watermarks(entries, counts, DAILY_ENTRY_KEYS)
        .join(day_counts, list(DAILY_ENTRY_KEYS), "left")
        .fillna({"days_loaded": 0})
        .withColumn(
            "error_date",
            when(start_error.isNotNull(), run_date).when(next_day < run_date, next_day),
        )
        .select(
            *DAILY_ENTRY_KEYS,
            when(has_error, ERROR).otherwise(COMPLETE).alias("status"),
            "error_date",
            when(
                has_error, coalesce(start_error, "cannot_pull", lit("no_complete_pull"))
            ).alias("detail"),
            "days_loaded",
            "rows_loaded",
            "mark",
            when(has_error, col("mark")).otherwise(col("new_mark")).alias("new_mark"),
        )
    )
    return materialize(outcome, "outcome")


def failures(outcome: DataFrame) -> DataFrame:
    """Build audit rows for the failed entries in a `daily_outcome` result."""
    failed = outcome.filter(col("status") == ERROR)
    return build_error_audit_rows(
        failed.select(*DAILY_ENTRY_KEYS, col("error_date").alias("date"), "detail")
    )
