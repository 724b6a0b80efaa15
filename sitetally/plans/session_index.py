"""An index from each session to its hit dates, so that a job can find complete sessions without a full scan of hits.

    <index>/days/   `client_id`, `session_id`, the hit `date`, and the date on which those hits were `received`
    <index>/files/  the hit files that have already been processed

Session ids need not be ordered. The index is append-only, so hits must not be deleted from the source table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, explode, unix_date
from pyspark.sql.types import StructType

from sitetally.functions.dates import utc_start_of_day, utc_date
from sitetally.operators.pruning import (
    date_on_or_after,
    build_days_filter,
    prune_by_client_start,
    ts_from,
)
from sitetally.operators.sessions import SESSION_KEYS
from sitetally.scratch import materialize
from sitetally.sources.arrivals import process_new_files
from sitetally.sources.inputs import Inputs
from sitetally.sources.tables import AppendOnlyTable

_INDEX_SCHEMA = "client_id bigint, session_id bigint, date date, received date"
_CLIENT_DAY_KEYS = ["client_id", "date"]


@dataclass(frozen=True)
class SessionIndex:
    """Hits and their corresponding index rows. May contain duplicate rows."""

    hits: DataFrame
    days: DataFrame

    @classmethod
    def current(cls, inputs: Inputs, path: str) -> SessionIndex:
        """Update the index at `path` with any new `web_hits` files and return it."""
        index_table = AppendOnlyTable(
            inputs.spark, f"{path}/days", StructType.fromDDL(_INDEX_SCHEMA)
        )

        def append_to_index(hits: DataFrame) -> None:
            days = hits.select(
                *SESSION_KEYS,
                utc_date("ts").alias("date"),
                utc_date("received_at").alias("received"),
            )
            index_table.append(
                days.distinct().sortWithinPartitions("date", *SESSION_KEYS)
            )

        # Open the table before indexing, so that hits arriving in between are never visible without being indexed.
        all_hits = inputs["web_hits"]
        process_new_files(inputs, "web_hits", f"{path}/files", append_to_index)
        return cls(all_hits, index_table.read())

    def received_before(self, cutoff_date: date) -> SessionIndex:
        hits = self.hits.filter(col("received_at") < utc_start_of_day(cutoff_date))
        return SessionIndex(hits, self.days.filter(col("received") < cutoff_date))

    def days_of(self, sessions: DataFrame) -> DataFrame:
        """Return all index rows for the given sessions. Their keys are materialized so they can be broadcast if small.

        The scan prunes ids below each client's minimum requested id. If ids increase over time, this skips its history.
        """
        keys = materialize(sessions.select(*SESSION_KEYS).distinct(), "session-keys")
        session_id = col("session_id")
        pruned_days = prune_by_client_start(
            self.days, keys, session_id, lambda min_id: session_id >= min_id
        )
        return pruned_days.join(keys, list(SESSION_KEYS), "left_semi")

    def day_spans(self) -> DataFrame:
        """Count the `sessions` started per client and `date`, and how many of them `continued` on later days.

        `last_date` is their latest hit date. `received` is their latest arrival date, when the day's report last changed.
        """
        sessions = self.days.groupBy(*SESSION_KEYS).agg(
            F.min("date").alias("date"),
            F.max("date").alias("last_date"),
            F.max("received").alias("received"),
        )
        return sessions.groupBy(*_CLIENT_DAY_KEYS).agg(
            count("*").alias("sessions"),
            count_if(col("last_date") > col("date")).alias("continued"),
            *(F.max(name).alias(name) for name in ("last_date", "received")),
        )

    def hits_of_sessions_begun_on(self, client_days: DataFrame) -> DataFrame:
        """Return all hits of the sessions that started on the given (`client_id`, `date`) pairs.

        The scan is pruned to the dates on which these sessions have hits, and reads older data only for clients that need it.
        """
        pruned_days = prune_by_client_start(
            self.days, client_days, unix_date("date"), date_on_or_after("date")
        )
        active_session_days = self.days_of(
            pruned_days.join(client_days, _CLIENT_DAY_KEYS, "left_semi")
        )
        spans = active_session_days.groupBy(*SESSION_KEYS).agg(
            F.min("date").alias("date"), collect_set("date").alias("dates")
        )
        sessions = materialize(
            spans.join(client_days, _CLIENT_DAY_KEYS, "left_semi"), "session-days"
        )
        required_days = sessions.select("client_id", explode("dates").alias("date"))
        days_filter = build_days_filter(
            required_days.agg(collect_set(unix_date("date"))).first()[0]
        )
        pruned_hits = prune_by_client_start(
            self.hits.filter(days_filter), required_days, unix_date("date"), ts_from
        )
        return pruned_hits.join(sessions, list(SESSION_KEYS), "left_semi")
