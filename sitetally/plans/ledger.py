"""The pull ledger: tracks each pull's request, whether it is complete, and which responses are its pages.

    <ledger>/tries/  one row per response, without the body, as validated by the `verdicts` module
    <ledger>/files/  checkpoint of the archive files already processed

Fetches and loads are planned entirely from the ledger, and read the archive only for the pages they publish. The
ledger is derived from the archive alone, so it is rebuilt automatically in a new directory.

Next to the ledgers, `pull_ids/` records the maximum pull id across all feeds, so that ids are never reused.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from sitetally.operators.joins import join_lookup, union_by_name
from sitetally.operators.pruning import add_min_max_filter
from sitetally.operators.pulls import FEEDS, filter_by_feed, request_key
from sitetally.operators.verdicts import (
    MEASURED_COLUMNS,
    PULL_COLUMNS,
    judge_pulls,
    measure_attempts,
)
from sitetally.scratch import materialize, scratch_scope
from sitetally.sources.arrivals import process_new_files
from sitetally.sources.inputs import Inputs
from sitetally.sources.tables import AppendOnlyTable, Table

# Pull ids increase over time, so new responses touch only the latest few partitions. Block numbers wrap around.
PULLS_PER_BLOCK, PULL_BLOCKS = 1_000_000, 256

_RESPONSE = ["pull_id", "response_id"]
_TRIES = """
    pull_id bigint, feed string, client_id bigint, account_id string, sql_table_name string, report_date date,
    page_size int, device string, grain string, start_period int, end_period int,
    tries bigint, failed_tries bigint, complete boolean, rows_received bigint,
    start_row bigint, usable boolean, fetched_at timestamp, response_id bigint, row_count bigint, total bigint,
    response_client_id bigint, is_first boolean, is_page boolean, pull_block int"""


def _with_pull_block(tries: DataFrame) -> DataFrame:
    return tries.withColumn(
        "pull_block", expr(f"int(pmod(pull_id DIV {PULLS_PER_BLOCK}, {PULL_BLOCKS}))")
    )


def _revalidate_pulls(
    stored: DataFrame, changes: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the stored attempts, revalidating the pulls in `changes` after applying `transform` to their attempts."""
    if stored.inputFiles():
        # New pulls have higher ids than stored ones, so the lookup of existing attempts can skip nearly every file.
        changes = add_min_max_filter(changes, "pull_id")
    changed_ids = changes.select("pull_id").distinct()
    affected, unaffected = (
        join_lookup(stored, changed_ids, ["pull_id"], how)
        for how in ("left_semi", "left_anti")
    )
    return _with_pull_block(
        judge_pulls(transform(affected.selectExpr(*MEASURED_COLUMNS)))
    ).unionByName(unaffected)


def _add_attempts(stored: DataFrame, new: DataFrame) -> DataFrame:
    return _revalidate_pulls(stored, new, new.selectExpr(*MEASURED_COLUMNS).union)


def _remove_attempts(stored: DataFrame, lost: DataFrame) -> DataFrame:
    return _revalidate_pulls(
        stored, lost, lambda attempts: attempts.join(lost, _RESPONSE, "left_anti")
    )


@dataclass(frozen=True)
class PullLedger:
    """A pull ledger stored at `path`, which does not have to exist yet."""

    spark: SparkSession
    path: str

    def add(self, responses: DataFrame) -> None:
        """Merge responses into the ledger and revalidate their pulls using only the new and stored attempts.

        The merge is idempotent and independent of arrival order. It is a single atomic commit, so an interrupted run
        writes either all of the responses or none.
        """
        with scratch_scope():
            self._table.merge(
                _with_pull_block(measure_attempts(responses)), _add_attempts
            )

    def keep_only(self, responses: DataFrame) -> int:
        """Delete attempts missing from `responses`, revalidate their pulls, and return the number deleted.

        Only the id columns of `responses` are read. A pull retains its request as long as any attempt remains. The
        delete is a single commit that rewrites only the affected partitions.
        """
        with scratch_scope():
            stored_keys = self._table.read().select(*_RESPONSE, "pull_block")
            lost = materialize(
                join_lookup(
                    stored_keys,
                    responses.select(_RESPONSE).distinct(),
                    _RESPONSE,
                    "left_anti",
                ),
                "lost",
            )
            if lost_count := lost.count():
                self._table.merge(lost, _remove_attempts)
            return lost_count

    def catch_up(self, inputs: Inputs, feed: str) -> PullLedger:
        """Incrementally ingest a feed's newly archived responses. A ledger must always be used with the same feed."""

        def add_feed_responses(responses: DataFrame) -> None:
            if "report_responses" in inputs.overrides:
                responses = responses.join(self.tries(), _RESPONSE, "left_anti")
            self.add(filter_by_feed(responses, feed))

        process_new_files(
            inputs, "report_responses", f"{self.path}/files", add_feed_responses
        )
        return self

    def tries(self) -> DataFrame:
        """Return one row per response, with its pull's request and validation result."""
        return self._table.read().drop("pull_block")

    def pulls(self) -> DataFrame:
        """Return one row per pull with its request, `tries`, `failed_tries`, `complete` and `rows_received`."""
        return self.tries().filter("is_first").select(*PULL_COLUMNS)

    def answers(self) -> DataFrame:
        """Return the attempts of complete pulls that are flagged `is_first` or `is_page`."""
        return self.tries().filter("complete AND (is_first OR is_page)")

    def report(self) -> DataFrame:
        """Return the `pulls` of the known feeds with their ordered `page_ids` and an `is_current` flag.

        A pull is current if it has the highest id among the complete pulls for the same request.
        """
        attempts = filter_by_feed(self.tries(), *FEEDS)
        pulls = attempts.filter("is_first").select(
            *PULL_COLUMNS, struct(request_key(), "device").alias("request")
        )
        current_ids = (
            pulls.filter("complete")
            .groupBy("request")
            .agg(F.max("pull_id").alias("current_id"))
        )
        ordered_ids = sort_array(collect_list(struct("start_row", "response_id")))[
            "response_id"
        ]
        pages = (
            attempts.filter("is_page")
            .groupBy("pull_id")
            .agg(ordered_ids.alias("page_ids"))
        )
        page_ids = coalesce("page_ids", array().cast("array<bigint>")).alias("page_ids")
        is_current = col("pull_id").eqNullSafe(col("current_id")).alias("is_current")
        enriched = join_lookup(pulls, current_ids, ["request"], "left").join(
            pages, "pull_id", "left"
        )
        return enriched.select(
            *pulls.drop("request", "rows_received").columns,
            page_ids,
            "rows_received",
            is_current,
        )

    @cached_property
    def _table(self) -> Table:
        return Table(
            self.spark, f"{self.path}/tries", StructType.fromDDL(_TRIES), "pull_block"
        )


def _open_ledger(spark: SparkSession, output: str, name: str) -> PullLedger:
    return PullLedger(spark, f"{output}/ledger/{name}")


def _open_max_pull_id_log(spark: SparkSession, output: str) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark, f"{output}/ledger/pull_ids/highest", StructType.fromDDL("pull_id bigint")
    )


def _record_max_pull_id(rows: DataFrame, output: str) -> None:
    _open_max_pull_id_log(rows.sparkSession, output).append(
        rows.agg(F.max("pull_id").alias("pull_id"))
    )


def current_ledger(
    inputs: Inputs, output: str, feed: str, name: str | None = None
) -> PullLedger:
    """Return a feed's ledger under `output`, synced with the archive. A different archive needs its own `name`."""
    return _open_ledger(inputs.spark, output, name or feed).catch_up(inputs, feed)


def read_stored_pulls(spark: SparkSession, output: str) -> DataFrame:
    """Read the pulls stored in all feed ledgers, without checking the archive for new files."""
    return union_by_name(_open_ledger(spark, output, feed).pulls() for feed in FEEDS)


def get_used_pull_ids(inputs: Inputs, output: str) -> DataFrame:
    """Return a subset of used `pull_id`s that includes the highest known to have been archived.

    Archive files that were already processed are not reread. The archive alone is not enough: if it loses a file, an
    id could be reused and a ledger would treat the new pull as a continuation of the lost one.
    """
    spark = inputs.spark
    checkpoint_path = f"{output}/ledger/pull_ids/files"
    process_new_files(
        inputs,
        "report_responses",
        checkpoint_path,
        lambda new: _record_max_pull_id(new, output),
    )
    recorded_ids = _open_max_pull_id_log(spark, output).read()
    ledger_ids = union_by_name(
        _open_ledger(spark, output, feed).tries().select("pull_id") for feed in FEEDS
    )
    if (max_id := recorded_ids.agg(F.max("pull_id")).first()[0]) is not None:
        # A ledger can hold a higher id only if an archive file was lost, so the scan can skip nearly all history.
        ledger_ids = ledger_ids.filter(col("pull_id") > max_id)
    return union_by_name([recorded_ids, ledger_ids])


def purge_lost_responses(
    inputs: Inputs, output: str, feeds: Iterable[str] = FEEDS
) -> dict[str, int]:
    """Delete responses permanently lost from the archive from the ledgers, and return the count per feed.

    If a pull becomes incomplete, its request falls back to an older pull or is reissued by the next fetch. Purged ids
    are never reused. A missing archive raises an error, since it more likely indicates a wrong path.
    """
    archive = inputs["report_responses"]
    purged_counts = {}
    for feed in dict.fromkeys(feeds):
        ledger = _open_ledger(inputs.spark, output, feed)
        _record_max_pull_id(ledger.tries(), output)
        purged_counts[feed] = ledger.keep_only(archive)
    return purged_counts
