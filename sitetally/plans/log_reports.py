"""Compute the registered reports from raw logs instead of loading them from archived responses.

These jobs maintain their own tables and watermarks, so they can share an output directory with the loads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, date_add, lit, when

from sitetally.functions.text import map_values
from sitetally.operators import ranks, traffic
from sitetally.operators.joins import union_by_name
from sitetally.operators.pruning import prune_to_pending_rows
from sitetally.operators.rank_specs import (
    MEASURE_TYPES,
    RANK_ENTRY_KEYS,
    TIME_COLUMN,
    parse_filters,
)
from sitetally.operators.registry import (
    DAILY_ENTRY_KEYS,
    SEARCH_TABLE,
    filter_by_datasets,
    explode_pending_days,
    rank_entries,
    get_runnable_traffic_entries,
    search_entries,
)
from sitetally.operators.rows import add_lineage_columns
from sitetally.operators.search import compute_pending_page_performance
from sitetally.operators.traffic_specs import (
    TrafficSpec,
    parse_report_definitions,
    spec_from_definition,
)
from sitetally.plans.rank_load import collect_spec_fields, build_rejection_audit_rows
from sitetally.plans.session_index import SessionIndex
from sitetally.plans.store import (
    JobStore,
    PublishedRun,
    advance_watermarks,
    build_complete_audit_rows,
    count_rows,
    build_error_audit_rows,
    with_table_name,
)
from sitetally.plans.targets import (
    TargetTables,
    iter_definition_batches,
    union_batch_results,
)
from sitetally.scratch import materialize
from sitetally.sources.inputs import Inputs


def _publish(
    store: JobStore,
    watermarks: DataFrame,
    rows: DataFrame,
    definitions: DataFrame,
    get_columns: Callable[[Row], Sequence[str]],
    errors: DataFrame,
    period_col: str = "date",
) -> PublishedRun:
    """Stage report rows, publish each defined table, log the row counts and `errors`, and advance the watermarks.

    `watermarks` holds each entry's key columns and `mark`. Only the (entry, period) pairs in `rows` are overwritten.
    """

    def get_quoted_columns(definition: Row) -> list[str]:
        return [f"`{name}`" for name in dict.fromkeys(get_columns(definition))]

    entry_keys = tuple(watermarks.drop("mark").columns)
    staged = materialize(rows, "report-rows", partition_by="sql_table_name")
    targets = TargetTables(
        store,
        definitions,
        staged,
        staged.select(*entry_keys, period_col).distinct(),
        period_col,
        get_quoted_columns,
    )
    targets.publish()
    counts = count_rows(staged, entry_keys, period_col)
    store.log(union_by_name([build_complete_audit_rows(counts), errors]))
    return PublishedRun(
        store, targets, advance_watermarks(watermarks, counts, entry_keys), targets.read
    ).commit()


def _build_bad_watermark_errors(entries: DataFrame, run_date: date) -> DataFrame:
    invalid = entries.filter(col("mark").isNull())
    return build_error_audit_rows(
        invalid.select(
            *DAILY_ENTRY_KEYS,
            lit(run_date).alias("date"),
            lit("bad_mark").alias("detail"),
        )
    )


def publish_search_report(inputs: Inputs, output: str, run_date: date) -> PublishedRun:
    """Publish per-page search performance for each client's pending days, and advance the watermarks."""
    store = JobStore(inputs.spark, output, "search_reports")
    entries = search_entries(store.current_registry(inputs))
    pruned_log = prune_to_pending_rows(
        inputs["search_log"], entries, date_add("mark", 1), run_date
    )
    rows = add_lineage_columns(
        compute_pending_page_performance(pruned_log, entries, run_date), run_date
    )
    errors = _build_bad_watermark_errors(entries, run_date)
    definitions = with_table_name(inputs.spark.range(1), SEARCH_TABLE)
    return _publish(
        store,
        entries,
        with_table_name(rows, SEARCH_TABLE),
        definitions,
        lambda _: rows.columns,
        errors,
    )


def read_catalog(
    catalog: DataFrame,
) -> Iterator[tuple[dict[str, TrafficSpec], dict[str, str]]]:
    """Yield the valid specs and the validation errors for each batch of definitions, both keyed by table name."""
    for batch in iter_definition_batches(parse_report_definitions(catalog)):
        specs, errors = {}, {}
        for definition in batch:
            try:
                specs[definition.sql_table_name] = spec_from_definition(definition)
            except ValueError as exc:
                errors[definition.sql_table_name] = str(exc)
        yield specs, errors


def report_traffic(inputs: Inputs, output: str, run_date: date) -> PublishedRun:
    """Publish each traffic entry's catalog report for its pending days, and advance the watermarks.

    Conflicting and malformed definitions are logged as errors.
    """

    def get_columns(definition: Row) -> list[str]:
        spec = spec_from_definition(definition)
        return ["client_id", "date", *spec.dimensions, *spec.metrics]

    def errors_to_df(errors: Mapping[str, str]) -> DataFrame:
        detail = (
            map_values(col("sql_table_name"), errors).cast("string").alias("detail")
        )
        return catalog.select("sql_table_name", detail).dropna().distinct()

    store = JobStore(inputs.spark, output, "traffic_reports")
    catalog = inputs["traffic_catalog"]
    invalid_tables = union_batch_results(
        errors_to_df(errors) for _, errors in read_catalog(catalog)
    )
    definitions = parse_report_definitions(catalog).join(
        invalid_tables, "sql_table_name", "left_anti"
    )
    entries = get_runnable_traffic_entries(store.current_registry(inputs)).select(
        *DAILY_ENTRY_KEYS, "mark"
    )
    matched = materialize(
        entries.join(definitions, "sql_table_name", "left_semi"), "traffic-entries"
    )
    unmatched = entries.join(matched, list(DAILY_ENTRY_KEYS), "left_anti").withColumn(
        "detail", lit("unknown_table")
    )
    catalog_errors = build_error_audit_rows(
        union_by_name([invalid_tables, unmatched]).withColumn("date", lit(run_date))
    )

    index = SessionIndex.current(inputs, f"{output}/session_index/{store.job}")
    hits = index.hits_of_sessions_begun_on(explode_pending_days(matched, run_date))
    recent_hits = materialize(hits.drop("received_at"), "recent-hits")
    rows = union_batch_results(
        traffic.entry_reports(recent_hits, matched, specs, run_date)
        for specs, _ in read_catalog(catalog)
    )
    return _publish(
        store,
        entries,
        rows,
        definitions,
        get_columns,
        union_by_name([catalog_errors, _build_bad_watermark_errors(matched, run_date)]),
    )


def publish_rank_reports(
    inputs: Inputs,
    output: str,
    run_date: date,
    dataset: str,
    rules: ranks.RankRules = ranks.DEFAULT_RULES,
) -> PublishedRun:
    """Publish one dataset's report for each rank entry's pending periods, and advance the watermarks.

    Entries that are invalid or use an unknown filter type are logged as errors.
    """
    store = JobStore(inputs.spark, output, f"{dataset}_reports")
    status = col("status")
    validated_status = when(
        (status == "due") & ~col("filters_known"), "unknown_filter"
    ).otherwise(status)
    registered = filter_by_datasets(
        rank_entries(store.current_registry(inputs), run_date), [dataset]
    )
    entries = materialize(
        parse_filters(registered).withColumn("status", validated_status), "rank-entries"
    )
    due_entries = entries.filter(status == "due")
    observations = prune_to_pending_rows(
        inputs["rank_observations"], due_entries, col("first_day"), run_date
    )
    report = ranks.build_entry_reports(
        observations, inputs["keyword_groups"], due_entries, dataset, rules
    )
    rows = add_lineage_columns(report, run_date)
    base_columns = rows.drop("sql_table_name", *MEASURE_TYPES[dataset]).columns

    def get_columns(fields: Row) -> list[str]:
        return [
            *base_columns,
            *(name for name in MEASURE_TYPES[dataset] if name in fields.measures),
        ]

    rows = rows.select("sql_table_name", *base_columns, *MEASURE_TYPES[dataset])
    watermarks = entries.select(*RANK_ENTRY_KEYS, "mark")
    definitions = collect_spec_fields(entries, "sql_table_name")
    return _publish(
        store,
        watermarks,
        rows,
        definitions,
        get_columns,
        build_rejection_audit_rows(entries, run_date),
        TIME_COLUMN,
    )
