"""Load weekly and monthly rank reports from archived responses, using the schema defined by each entry's spec."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    inline_outer,
    lit,
    sort_array,
    to_json,
    when,
)

from sitetally.operators.flatten import flatten_rank_pages
from sitetally.operators.joins import union_by_name
from sitetally.operators.pulls import (
    RANK,
    REQUEST_DETAIL_COLUMNS,
    requested_periods,
    covers_periods,
)
from sitetally.operators.rank_specs import (
    DATASETS,
    LINEAGE_COLUMNS,
    RANK_ENTRY_KEYS,
    TIME_COLUMN,
    RankColumn,
    map_fields_to_columns,
    spec_fields,
)
from sitetally.operators.registry import (
    filter_by_datasets,
    rank_entries,
    update_watermarks,
)
from sitetally.operators.rows import hash_bucket, add_lineage_columns
from sitetally.parallel import run_concurrently
from sitetally.plans.ledger import PullLedger, current_ledger
from sitetally.plans.loading import SelectedPulls, select_pulls
from sitetally.plans.store import (
    LOAD_TIMESTAMP_COLUMNS,
    JobStore,
    PublishedRun,
    advance_watermarks,
    build_complete_audit_rows,
    count_rows,
    build_error_audit_rows,
)
from sitetally.plans.targets import TargetTables
from sitetally.scratch import materialize
from sitetally.sources.inputs import Inputs
from sitetally.sources.tables import Table

REGISTRY_BUCKETS = 8

_ENTRY_CONTEXT_COLUMNS = (
    *RANK_ENTRY_KEYS,
    "grain",
    "first_day",
    "last_day",
    "spec_fields",
)
_PAGE_CONTEXT_COLUMNS = (*_ENTRY_CONTEXT_COLUMNS, "pull_id")
_WORKING_COLUMNS = (*_PAGE_CONTEXT_COLUMNS, "body", "element", "reason")


def collect_spec_fields(entries: DataFrame, *keys: str) -> DataFrame:
    """Collect the sorted, distinct `dimensions` and `measures` from the specs of valid entries, grouped by `keys`."""
    array_columns = ("dimensions", "measures")
    return (
        entries.filter(col("status").isin("due", "current"))
        .select(*keys, inline_outer(arrays_zip(*array_columns)))
        .groupBy(*keys)
        .agg(*(sort_array(collect_set(name)).alias(name) for name in array_columns))
    )


def build_rejection_audit_rows(entries: DataFrame, run_date: date) -> DataFrame:
    """Build error audit rows for entries whose status is neither `due` nor `current`."""
    rejected = entries.filter(~col("status").isin("due", "current"))
    return build_error_audit_rows(
        rejected.select(
            *RANK_ENTRY_KEYS, lit(run_date).alias("date"), col("status").alias("detail")
        )
    )


def _build_select_list(
    lineage: Sequence[str], columns: Mapping[str, RankColumn], fields: Row
) -> list[str]:
    ordered_fields = dict.fromkeys(
        [*sorted({*fields.dimensions, TIME_COLUMN}), *fields.measures]
    )
    return [*lineage, *(f"`{columns[field].name}`" for field in ordered_fields)]


def _build_targets(
    store: JobStore,
    entries: DataFrame,
    rows: DataFrame,
    counts: DataFrame,
    columns: Mapping[str, RankColumn],
) -> TargetTables:
    scope = counts.select(
        *RANK_ENTRY_KEYS, col("date").alias(TIME_COLUMN)
    ).withColumnsRenamed(LINEAGE_COLUMNS)
    write_projection = partial(
        _build_select_list,
        [f"{name} AS {stored_name}" for name, stored_name in LINEAGE_COLUMNS.items()],
        columns,
    )
    read_projection = partial(
        _build_select_list,
        [f"{stored_name} AS {name}" for name, stored_name in LINEAGE_COLUMNS.items()],
        columns,
    )
    return TargetTables(
        store,
        collect_spec_fields(entries, "sql_table_name"),
        rows,
        scope,
        TIME_COLUMN,
        write_projection,
        read_projection,
    )


def select_latest_pulls(
    due_entries: DataFrame, ledger: PullLedger, inputs: Inputs
) -> SelectedPulls:
    """Select the latest complete pull covering each due entry's pending periods, if there is one.

    If no pull covers all pending periods, fall back to one that covers only the earlier ones. A pull that omits the
    first pending period is never selected, since it would leave a gap before the watermark. A pull with no recorded
    periods is assumed to cover them all.
    """

    def max_pull_id_where(condition: Column) -> Column:
        return F.max(when(condition, col("pull_id")))

    def select_latest_per_entry(complete_pulls: DataFrame) -> DataFrame:
        covering_id = coalesce(
            max_pull_id_where(covers_periods(col("end_period"))),
            max_pull_id_where(covers_periods(col("start_period") + 1)),
        )
        pull_id = greatest(
            covering_id, max_pull_id_where(col("asked.grain").isNull())
        ).alias("pull_id")
        return complete_pulls.groupBy(*_ENTRY_CONTEXT_COLUMNS).agg(pull_id)

    answers = (
        ledger.answers()
        .withColumn("asked", requested_periods())
        .drop(*REQUEST_DETAIL_COLUMNS)
    )
    candidates = answers.join(
        due_entries.withColumn("spec_fields", spec_fields()), list(RANK_ENTRY_KEYS)
    )
    return select_pulls(candidates, select_latest_per_entry, inputs).in_feed(RANK)


def _stage_rows(
    selected: SelectedPulls, columns: Mapping[str, RankColumn], run_date: date
) -> DataFrame:
    """Stage typed, deduplicated rows. Rows with a rejection `reason` keep their raw `element` and must not be published."""
    time_col = col(TIME_COLUMN)
    is_in_range = time_col.between(col("first_day"), col("last_day"))
    reason = when(time_col.isNull(), "invalid_time").when(~is_in_range, "out_of_range")
    rows = (
        flatten_rank_pages(selected.bodies(*_PAGE_CONTEXT_COLUMNS), columns)
        .withColumns(
            {"reason": reason, "element": when(reason.isNotNull(), to_json("element"))}
        )
        .drop("grain", "first_day", "last_day")
        .distinct()
    )
    return selected.stage(
        add_lineage_columns(rows, run_date), "rank-rows", partition_by="sql_table_name"
    )


def _quarantine_rejected_rows(staged: DataFrame, pulls: DataFrame, output: str) -> None:
    rejected = staged.select(
        *RANK_ENTRY_KEYS, "pull_id", "reason", "element", "time_stamp"
    ).dropna(subset="reason")
    table = Table(
        staged.sparkSession,
        f"{output}/quarantine/rank_elements",
        rejected.schema,
        "reason",
        LOAD_TIMESTAMP_COLUMNS,
    )
    table.replace(rejected, pulls.select("pull_id"))


def _compute_entry_outcomes(
    entries: DataFrame, pulls: DataFrame, counts: DataFrame
) -> DataFrame:
    """Compute and materialize each entry's `status`, `mark`, `rows_loaded` and `new_mark`."""
    status = when(
        expr("status = 'due' AND pull_id IS NULL"), "no_complete_pull"
    ).otherwise(col("status"))
    entries_with_pulls = entries.join(
        pulls.select(*RANK_ENTRY_KEYS, "pull_id"), list(RANK_ENTRY_KEYS), "left"
    )
    watermarks = entries_with_pulls.select(
        *RANK_ENTRY_KEYS, status.alias("status"), "mark"
    )
    return materialize(
        advance_watermarks(watermarks, counts, RANK_ENTRY_KEYS), "outcome"
    )


def publish_ranks(
    inputs: Inputs, output: str, run_date: date, datasets: Sequence[str] = DATASETS
) -> PublishedRun:
    """Publish and log the pending periods of the due entries in `datasets`, without advancing any watermark.

    A table's schema is the union of the columns of all specs that write to it. Elements whose time is invalid or out
    of range go to `quarantine/rank_elements`. Every due entry is logged, even if it loads no rows.
    """

    def read_entries() -> tuple[DataFrame, Mapping[str, RankColumn]]:
        registered = rank_entries(store.current_registry(inputs), run_date)
        dataset_entries = materialize(
            filter_by_datasets(registered, datasets), "rank-entries"
        )
        return dataset_entries, map_fields_to_columns(
            *collect_spec_fields(dataset_entries).first(), _WORKING_COLUMNS
        )

    spark = inputs.spark
    store = JobStore(spark, output, RANK)
    (entries, columns), ledger = run_concurrently(
        spark, [read_entries, partial(current_ledger, inputs, output, RANK)]
    )
    due_entries = entries.filter(col("status") == "due")
    selected = select_latest_pulls(due_entries, ledger, inputs)
    staged = _stage_rows(selected, columns, run_date)

    valid_rows = staged.filter(col("reason").isNull()).drop(
        "pull_id", "element", "reason"
    )
    counts = materialize(
        count_rows(valid_rows, RANK_ENTRY_KEYS, TIME_COLUMN), "rank-counts"
    )
    targets = _build_targets(store, entries, valid_rows, counts, columns)
    write_quarantine = partial(
        _quarantine_rejected_rows, staged, selected.pulls, output
    )
    *_, outcome = run_concurrently(
        spark,
        [
            targets.publish,
            write_quarantine,
            partial(_compute_entry_outcomes, entries, selected.pulls, counts),
        ],
    )
    empty_entries = outcome.filter("status = 'due' AND rows_loaded = 0").select(
        *RANK_ENTRY_KEYS
    )
    zero_counts = empty_entries.withColumns(
        {"date": lit(run_date), "row_count": lit(0), "detail": lit("no_rows")}
    )
    store.log(
        union_by_name(
            [
                build_complete_audit_rows(union_by_name([counts, zero_counts])),
                build_rejection_audit_rows(outcome, run_date),
            ]
        )
    )
    return PublishedRun(store, targets, outcome, targets.read)


def load_ranks(
    inputs: Inputs, output: str, run_date: date, datasets: Sequence[str] = DATASETS
) -> PublishedRun:
    """Load each due entry's closed weeks or months into its target table and advance the watermarks."""
    return publish_ranks(inputs, output, run_date, datasets).commit()


def get_latest_loaded_periods(loaded_rows: DataFrame) -> DataFrame:
    """Return each entry's latest loaded period as `latest_time`."""
    return loaded_rows.groupBy(*RANK_ENTRY_KEYS).agg(
        F.max(TIME_COLUMN).alias("latest_time")
    )


def update_registry_copy(
    registry: DataFrame, loaded_rows: DataFrame, output: str
) -> DataFrame:
    """Upsert a stored copy of the rank registry, advancing each entry's watermark to its latest loaded period.

    Missing entries are inserted. Watermarks never move backward, and other columns are unchanged. Returns the copy.
    """
    watermarks = get_latest_loaded_periods(loaded_rows).withColumnRenamed(
        "latest_time", "new_mark"
    )

    def upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return update_watermarks(
            union_by_name(
                [stored, incoming.join(stored, list(RANK_ENTRY_KEYS), "left_anti")]
            ),
            watermarks,
            RANK_ENTRY_KEYS,
        )

    entries = registry.distinct().withColumn(
        "bucket", hash_bucket(RANK_ENTRY_KEYS, REGISTRY_BUCKETS)
    )
    registry_copy = Table(
        registry.sparkSession, f"{output}/registries/rank", entries.schema, "bucket"
    )
    registry_copy.merge(entries, upsert)
    return registry_copy.read().drop("bucket")
