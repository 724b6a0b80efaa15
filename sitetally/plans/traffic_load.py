"""Load the catalog's daily traffic reports from stored responses."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, when

from sitetally.naming import make_unique_column_names
from sitetally.operators.flatten import flatten_traffic_pages
from sitetally.operators.joins import union_by_name
from sitetally.operators.pulls import TRAFFIC
from sitetally.operators.registry import DAILY_ENTRY_KEYS, traffic_entries
from sitetally.operators.traffic_specs import (
    parse_report_definitions,
    report_column_counts,
)
from sitetally.parallel import run_concurrently
from sitetally.plans.ledger import current_ledger
from sitetally.plans.loading import daily_outcome, select_daily_pulls, failures
from sitetally.plans.store import (
    JobStore,
    PublishedRun,
    build_complete_audit_rows,
    count_rows,
)
from sitetally.plans.targets import TargetTables
from sitetally.scratch import materialize
from sitetally.sources.inputs import Inputs

_BASE_COLUMNS = ("client_id", "site_url", "date")


def _get_column_names(definition: Row) -> tuple[list[str], list[str]]:
    """Derive a table's dimension and metric column names from the catalog: `ga:sessions` becomes `ga_sessions`."""
    names = make_unique_column_names(
        [*definition.dimensions, *definition.metrics],
        (*_BASE_COLUMNS, "sql_table_name"),
    )
    return names[: len(definition.dimensions)], names[len(definition.dimensions) :]


def _arrays_to_columns_exprs(definition: Row) -> list[str]:
    dimensions, metrics = _get_column_names(definition)
    return [
        *_BASE_COLUMNS,
        *(
            f"get(dimension_values, {index}) AS `{name}`"
            for index, name in enumerate(dimensions)
        ),
        *(
            f"get(metric_values, {index}) AS `{name}`"
            for index, name in enumerate(metrics)
        ),
    ]


def _columns_to_arrays_exprs(definition: Row) -> list[str]:
    dimensions, metrics = (
        ", ".join(f"`{name}`" for name in names)
        for names in _get_column_names(definition)
    )
    return [
        *_BASE_COLUMNS,
        f"CAST(array({dimensions}) AS array<string>) AS dimension_values",
        f"CAST(array({metrics}) AS array<double>) AS metric_values",
    ]


def _prepare_load_entries(store: JobStore, inputs: Inputs) -> DataFrame:
    """Materialize the runnable entries with their report's column counts and any error that blocks loading."""
    registry = store.current_registry(inputs)
    status = col("status")
    entries = traffic_entries(
        registry, inputs["traffic_catalog"], inputs["list_responses"]
    ).select(
        *DAILY_ENTRY_KEYS,
        "mark",
        "site_url",
        *report_column_counts(),
        when(status == "unknown_table", status).alias("cannot_start"),
        when(status == "no_profile", status).alias("cannot_pull"),
    )
    return materialize(entries, "traffic-entries")


def publish_traffic(inputs: Inputs, output: str, run_date: date) -> PublishedRun:
    """Publish and log each ready entry's pending days without advancing watermarks. Failures are isolated per entry."""
    spark = inputs.spark
    store = JobStore(spark, output, TRAFFIC)
    entries, ledger = run_concurrently(
        spark,
        [
            partial(_prepare_load_entries, store, inputs),
            partial(current_ledger, inputs, output, TRAFFIC),
        ],
    )
    ready_entries = entries.filter(
        coalesce("cannot_start", "cannot_pull").isNull()
    ).drop("cannot_start", "cannot_pull")
    selected_pulls = select_daily_pulls(
        ready_entries, DAILY_ENTRY_KEYS, ledger, inputs, run_date
    ).in_feed(TRAFFIC)
    rows = flatten_traffic_pages(
        selected_pulls.bodies(
            "sql_table_name", *_BASE_COLUMNS, "dimension_count", "metric_count"
        )
    )
    staged = selected_pulls.stage(
        rows.distinct(), "traffic-rows", partition_by="sql_table_name"
    )

    definitions = parse_report_definitions(inputs["traffic_catalog"]).filter(
        ~col("conflicting")
    )
    pulled_days = selected_pulls.pulls.select(*DAILY_ENTRY_KEYS, "date")
    targets = TargetTables(
        store,
        definitions,
        staged,
        pulled_days,
        "date",
        _arrays_to_columns_exprs,
        _columns_to_arrays_exprs,
    )
    row_counts = materialize(count_rows(staged, DAILY_ENTRY_KEYS), "traffic-counts")
    _, outcome = run_concurrently(
        spark,
        [
            targets.publish,
            partial(daily_outcome, entries, pulled_days, row_counts, run_date),
        ],
    )
    store.log(union_by_name([build_complete_audit_rows(row_counts), failures(outcome)]))
    return PublishedRun(store, targets, outcome, targets.read)


def load_traffic(inputs: Inputs, output: str, run_date: date) -> PublishedRun:
    """Load each ready entry's pending days into its target table and advance the watermarks."""
    return publish_traffic(inputs, output, run_date).commit()
