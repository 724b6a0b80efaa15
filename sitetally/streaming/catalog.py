"""Registry of streaming jobs, keyed by the name of the table each one maintains."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from sitetally.sources.inputs import Inputs
from sitetally.streaming import closed_periods, current_tables
from sitetally.streaming.job import StreamJob


class _StreamSpec(NamedTuple):
    job: Callable[..., StreamJob]
    arriving_table: str
    static_tables: tuple[str, ...] = ()


STREAMS = {
    "closed_search_days": _StreamSpec(closed_periods.closed_days_job, "search_log"),
    "closed_rank_weeks": _StreamSpec(
        closed_periods.closed_weeks_job, "rank_observations"
    ),
    "visits": _StreamSpec(closed_periods.visits_job, "web_hits"),
    "staged_search_rows": _StreamSpec(
        current_tables.staged_responses_job, "report_responses"
    ),
    "pull_ledger": _StreamSpec(current_tables.ledger_job, "report_responses"),
    "query_class_totals": _StreamSpec(
        current_tables.query_classes_job, "search_log", ("search_registry",)
    ),
    "current_ratings": _StreamSpec(
        current_tables.current_ratings_job, "listing_pages", ("hotel_locations",)
    ),
}


def build_stream(
    table: str, inputs: Inputs, output: str, files_per_batch: int | None = None
) -> StreamJob:
    """Build the streaming job that maintains `table` from new files in its source directory."""
    build_job, source_table, static_tables = STREAMS[table]
    return build_job(
        inputs.stream(source_table, files_per_batch),
        *(inputs[name] for name in static_tables),
        output,
    )
