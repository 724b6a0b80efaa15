"""Storage for an incremental job's target tables, watermarks and audit log partition.

    <output>/<job>/<table>/         target tables, partitioned by day or period
    <output>/marks/<job>/           append-only watermark history; the latest row per entry applies
    <output>/audit_log/feed=<job>/  one table shared by all jobs

A run publishes its data first and commits watermarks last. Publishing overwrites by key and is idempotent, so a run
that fails in between can be recovered by rerunning it.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, current_timestamp, greatest, lit
from pyspark.sql.types import StructType

from sitetally.naming import sanitize_folder_name
from sitetally.operators.pulls import RANK, SEARCH, TRAFFIC
from sitetally.operators.rank_specs import RANK_ENTRY_KEYS
from sitetally.operators.registry import DAILY_ENTRY_KEYS, mark, update_watermarks
from sitetally.operators.rows import latest
from sitetally.scratch import exists, materialize
from sitetally.sources.inputs import Inputs
from sitetally.sources.tables import AppendOnlyTable, Table

logger = logging.getLogger(__name__)

COMPLETE, ERROR = "Complete", "Error"
# The two names that target tables use for the run date column.
LOAD_TIMESTAMP_COLUMNS = ("time_stamp", "timeStamp")
# Maps each incremental job to the feed whose registry it processes. Load jobs are named after their feed.
FEED_BY_JOB = {
    SEARCH: SEARCH,
    TRAFFIC: TRAFFIC,
    RANK: RANK,
    "search_reports": SEARCH,
    "traffic_reports": TRAFFIC,
    "keyword_reports": RANK,
    "keywordgroup_reports": RANK,
}
# Job name prefix for search reports grouped by other dimensions, each of which runs as its own job.
SEARCH_REPORT_PREFIX = "search_by"

_ENTRY_KEYS = {SEARCH: ("client_id",), TRAFFIC: DAILY_ENTRY_KEYS, RANK: RANK_ENTRY_KEYS}
_RUN_SCHEMA = "run_id string, logged_at timestamp"
_WATERMARK_SCHEMA = f"{_RUN_SCHEMA}, client_id bigint, account_id string, sql_table_name string, new_mark date, rewound boolean"
_AUDIT_SCHEMA = f"""
    {_RUN_SCHEMA}, client_id bigint, account_id string, table_name string, date date, start_row bigint, status string,
    row_count bigint, rows_so_far bigint, detail string"""


@dataclass(frozen=True)
class JobStore:
    """Access to a job's tables, watermarks and audit log for a single run."""

    spark: SparkSession
    output: str
    job: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def table(self, name: str, schema: StructType, partition_by: str) -> Table:
        return Table(
            self.spark,
            self._path_of(name),
            schema,
            partition_by,
            LOAD_TIMESTAMP_COLUMNS,
        )

    def has_table(self, name: str) -> bool:
        return exists(self.spark, self._path_of(name))

    def current_registry(self, inputs: Inputs) -> DataFrame:
        """Return the job's registry, with `last_pull_date` set to the stored watermark if that is later or was rewound."""
        feed = (
            SEARCH
            if self.job.startswith(SEARCH_REPORT_PREFIX)
            else FEED_BY_JOB[self.job]
        )
        registry = inputs[f"{feed}_registry"]
        if not self._marks.exists():
            return registry
        watermarks = latest(
            self._marks.read(),
            _ENTRY_KEYS[feed],
            ["logged_at"],
            ["new_mark", "rewound"],
        )
        return materialize(
            update_watermarks(
                registry, watermarks, _ENTRY_KEYS[feed], may_go_back=col("rewound")
            ),
            "registry",
        )

    def store_marks(self, outcome: DataFrame) -> None:
        """Persist the watermarks that advanced, i.e. where `new_mark` is later than `mark`."""
        self._marks.append(
            self._of_this_run(outcome.filter(col("new_mark") > col("mark")))
        )
        logger.info("run %s of %s stored its marks", self.run_id, self.job)

    def rewind(self, entries: DataFrame, to: date) -> None:
        """Rewind the watermarks of the given `current_registry` rows, so that the next run reprocesses later dates."""
        rewound = entries.filter(mark() > to).withColumns(
            {"new_mark": lit(to), "rewound": lit(True)}
        )
        self._marks.append(self._of_this_run(rewound))

    def log(self, df: DataFrame) -> None:
        """Append rows to the audit log."""
        self._audit.append(
            self._of_this_run(df.withColumnRenamed("sql_table_name", "table_name"))
        )

    def logged(self) -> DataFrame:
        """Return the audit log rows for this run."""
        return self._audit.read().filter(col("run_id") == self.run_id)

    def _path_of(self, table_name: str) -> str:
        return f"{self.output}/{self.job}/{sanitize_folder_name(table_name)}"

    def _of_this_run(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"run_id": lit(self.run_id), "logged_at": current_timestamp()}
        )

    @property
    def _marks(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark,
            f"{self.output}/marks/{self.job}",
            StructType.fromDDL(_WATERMARK_SCHEMA),
        )

    @property
    def _audit(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark,
            f"{self.output}/audit_log/feed={self.job}",
            StructType.fromDDL(_AUDIT_SCHEMA),
        )


class TablesByName(Protocol):
    def __getitem__(self, name: str, /) -> Table: ...


@dataclass(frozen=True)
class PublishedRun:
    """A run that has written its target tables. Until `commit` is called, the next run will reprocess the same data."""

    store: JobStore
    # The target tables by name, including those that received no rows in this run.
    tables: TablesByName
    # One row per entry, with its watermark before (`mark`) and after (`new_mark`) the run.
    outcome: DataFrame
    # Reads all target tables as one DataFrame, with a `sql_table_name` column.
    read: Callable[[], DataFrame]

    def commit(self) -> PublishedRun:
        self.store.store_marks(self.outcome)
        return self


def with_table_name(df: DataFrame, name: str) -> DataFrame:
    """Add the target table name as a `sql_table_name` column."""
    return df.withColumn("sql_table_name", lit(name))


def build_error_audit_rows(failed_entries: DataFrame) -> DataFrame:
    """Build audit rows for entries that failed on `date`."""
    zero_counts = dict.fromkeys(("start_row", "row_count", "rows_so_far"), lit(0))
    return failed_entries.withColumns({"status": lit(ERROR), **zero_counts})


def build_complete_audit_rows(row_counts: DataFrame) -> DataFrame:
    """Build audit rows recording the `row_count` loaded for each `date`."""
    return row_counts.withColumn("status", lit(COMPLETE))


def count_rows(
    staged: DataFrame, keys: tuple[str, ...], period_col: str = "date"
) -> DataFrame:
    """Return the staged `row_count` per entry and `date` (a day, or the first day of a period)."""
    return staged.groupBy(*keys, col(period_col).alias("date")).agg(
        count("*").alias("row_count")
    )


def advance_watermarks(
    entries: DataFrame, row_counts: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Add `rows_loaded` and `new_mark`, which is the latest date with data rather than the end of the requested range."""
    load_stats = row_counts.groupBy(*keys).agg(
        F.sum("row_count").alias("rows_loaded"), F.max("date").alias("new_mark")
    )
    return entries.join(load_stats, list(keys), "left").withColumns(
        {
            "rows_loaded": coalesce("rows_loaded", lit(0)),
            "new_mark": greatest("new_mark", "mark"),
        }
    )
