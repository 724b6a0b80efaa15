"""Load search reports by arbitrary dimensions, either across all devices or per selected device."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from sitetally.naming import make_unique_column_names
from sitetally.operators.classify import classify_queries, get_distinct_queries
from sitetally.operators.flatten import SEARCH_METRICS, clean_search_rows
from sitetally.operators.joins import join_lookup, union_by_name
from sitetally.operators.pulls import SEARCH
from sitetally.operators.registry import DAILY_ENTRY_KEYS, search_entries
from sitetally.operators.requests import search_requests
from sitetally.operators.rows import add_lineage_columns
from sitetally.plans.fetching import (
    FETCH_BATCH_SIZE,
    fetch_requests,
    open_response_archive,
    filter_unfulfilled_requests,
)
from sitetally.plans.ledger import current_ledger
from sitetally.plans.loading import (
    SelectedPulls,
    daily_outcome,
    select_daily_pulls,
    failures,
)
from sitetally.plans.search_load import build_page_audit_rows
from sitetally.plans.store import (
    SEARCH_REPORT_PREFIX,
    JobStore,
    PublishedRun,
    count_rows,
    with_table_name,
)
from sitetally.scratch import materialize
from sitetally.sources.inputs import Inputs
from sitetally.sources.paging import PageReader
from sitetally.sources.retries import DEFAULT_RETRY_POLICY, Retries

_DAY_KEYS = ("client_id", "date")


@dataclass(frozen=True)
class SearchReport:
    """The dimensions to request, such as query and page, and optionally the devices to request separately."""

    dimensions: tuple[str, ...]
    devices: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        names = (*self.dimensions, *self.devices)
        if not self.dimensions or not all(
            re.fullmatch("[A-Za-z0-9]+", name) for name in names
        ):
            raise ValueError(
                "give at least one dimension, and name dimensions and devices with letters and digits"
            )

    @property
    def name(self) -> str:
        """The report's table name, also used as the job name for its watermarks and archived responses."""
        device_suffix = ["on", *sorted(set(self.devices))] if self.devices else []
        return "_".join([SEARCH_REPORT_PREFIX, *self.dimensions, *device_suffix])

    @property
    def request_columns(self) -> list[str]:
        return [*_DAY_KEYS, "device"] if self.devices else list(_DAY_KEYS)


def _stage_rows(
    report: SearchReport,
    selected_pulls: SelectedPulls,
    registry: DataFrame,
    run_date: date,
) -> DataFrame:
    dimension_columns = make_unique_column_names(
        report.dimensions, [*report.request_columns, *SEARCH_METRICS, "body", "row"]
    )
    rows = add_lineage_columns(
        clean_search_rows(
            selected_pulls.bodies(*report.request_columns), dimension_columns
        ),
        run_date,
    )
    rows = selected_pulls.stage(rows, "search-rows")
    if "query" not in dimension_columns:
        return rows
    classified_queries = classify_queries(get_distinct_queries(rows), registry).drop(
        "brand_score"
    )
    columns = dict.fromkeys([*rows.columns, *classified_queries.columns])
    return materialize(
        join_lookup(rows, classified_queries, ["client_id", "query"]).select(*columns),
        "classified-rows",
    )


def load_search_report(
    inputs: Inputs,
    output: str,
    run_date: date,
    report: SearchReport,
    reader: PageReader,
    retry_policy: Retries = DEFAULT_RETRY_POLICY,
    wave_size: int = FETCH_BATCH_SIZE,
) -> PublishedRun:
    """Fetch and publish each client's pending days for a report, log its pages, then advance the report's watermarks.

    The table has one column per dimension, plus `branding`, `is_local` and `is_question` if `query` is a dimension.
    Responses are archived next to the table, so the standard load never mistakes them for by-page reports. Requests
    with a complete pull in that archive are skipped, so a day loads once all its devices have succeeded, even if
    they did so in different runs.
    """
    store = JobStore(inputs.spark, output, report.name)
    registry = store.current_registry(inputs)
    entries = with_table_name(search_entries(registry), report.name)
    requests = with_table_name(
        search_requests(registry, run_date, report.dimensions, report.devices),
        report.name,
    )
    archive = open_response_archive(Inputs(inputs.spark, f"{output}/{report.name}"))
    ledger = current_ledger(archive.inputs, output, SEARCH, report.name)
    fetch_requests(
        filter_unfulfilled_requests(requests, ledger.pulls()),
        archive,
        ledger.tries(),
        reader,
        retry_policy,
        wave_size,
    )

    ledger.catch_up(archive.inputs, SEARCH)
    selected_pulls = select_daily_pulls(
        entries, DAILY_ENTRY_KEYS, ledger, archive.inputs, run_date, report.devices
    )
    staged_df = _stage_rows(report, selected_pulls, registry, run_date)
    table = store.table(report.name, staged_df.schema, "date")
    loaded_days = selected_pulls.pulls.select(*DAILY_ENTRY_KEYS, "date").distinct()
    table.replace(staged_df, loaded_days.select(*_DAY_KEYS))
    outcome = daily_outcome(
        entries,
        loaded_days,
        count_rows(with_table_name(staged_df, report.name), DAILY_ENTRY_KEYS),
        run_date,
    )
    store.log(
        union_by_name(
            [
                build_page_audit_rows(selected_pulls).withColumnRenamed(
                    "device", "detail"
                ),
                failures(outcome),
            ]
        )
    )
    return PublishedRun(
        store,
        {report.name: table},
        outcome,
        lambda: with_table_name(table.read(), report.name),
    ).commit()
