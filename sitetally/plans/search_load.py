"""Load daily search page reports from archived responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sitetally.operators.flatten import clean_search_rows
from sitetally.operators.joins import union_by_name
from sitetally.operators.pulls import SEARCH
from sitetally.operators.registry import DAILY_ENTRY_KEYS, SEARCH_TABLE, search_entries
from sitetally.operators.rows import add_lineage_columns
from sitetally.parallel import run_concurrently
from sitetally.plans.ledger import current_ledger
from sitetally.plans.loading import (
    SelectedPulls,
    daily_outcome,
    select_daily_pulls,
    failures,
)
from sitetally.plans.store import (
    JobStore,
    PublishedRun,
    build_complete_audit_rows,
    count_rows,
    with_table_name,
)
from sitetally.sources.inputs import Inputs

_DAY_KEYS = ("client_id", "date")


def build_page_audit_rows(selected: SelectedPulls) -> DataFrame:
    """Build audit rows for non-empty pages. Pages are contiguous, so `start_row + row_count` is the running total."""
    return build_complete_audit_rows(
        selected.pages.withColumn("rows_so_far", col("start_row") + col("row_count"))
    )


def publish_search(inputs: Inputs, output: str, run_date: date) -> PublishedRun:
    """Publish and log each client's pending days, without advancing any watermark."""
    store = JobStore(inputs.spark, output, SEARCH)
    entries = search_entries(store.current_registry(inputs))
    ledger = current_ledger(inputs, output, SEARCH)
    # Join on the client only: all search pulls load into one table, regardless of their `sql_table_name`.
    selected = select_daily_pulls(
        entries, ["client_id"], ledger, inputs, run_date
    ).in_feed(SEARCH)
    staged = selected.stage(
        add_lineage_columns(clean_search_rows(selected.bodies(*_DAY_KEYS)), run_date),
        "search-rows",
    )

    table = store.table(SEARCH_TABLE, staged.schema, "date")
    counts = count_rows(with_table_name(staged, SEARCH_TABLE), DAILY_ENTRY_KEYS)
    _, outcome = run_concurrently(
        inputs.spark,
        [
            lambda: table.replace(staged, selected.pulls.select(*_DAY_KEYS)),
            lambda: daily_outcome(entries, selected.pulls, counts, run_date),
        ],
    )
    store.log(union_by_name([build_page_audit_rows(selected), failures(outcome)]))
    return PublishedRun(
        store,
        {SEARCH_TABLE: table},
        outcome,
        lambda: with_table_name(table.read(), SEARCH_TABLE),
    )


def load_search(inputs: Inputs, output: str, run_date: date) -> PublishedRun:
    """Load each client's pending days into the search table and advance the watermarks."""
    return publish_search(inputs, output, run_date).commit()
