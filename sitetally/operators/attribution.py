"""Multi-touch attribution of conversions to the channels of the converting session and earlier sessions.

A *conversion* (or sale) is a session with a transaction. Its *path* is all of the visitor's sessions up to and
including it, with no lookback limit; without a visitor id, the path is just the converting session. A *channel* is
the source and medium of a session's first hit.

Paths are never expanded into rows, since a visitor with n conversions would produce n * n / 2 touchpoints. A session
is on the path of every conversion at or after it, so its credit is computed as a reverse cumulative sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from sitetally.functions.measures import money_total, alias_columns, total
from sitetally.operators.joins import join_lookup
from sitetally.operators.numbering import add_row_index, add_reverse_cumulative_sums
from sitetally.operators.rows import deduplicate_by_id
from sitetally.operators.sessions import SESSION_KEYS, get_session_starts
from sitetally.scratch import materialize

CHANNEL_COLUMNS = ("source", "medium")
# Conversion metrics and their aggregate functions.
_AMOUNT_AGGREGATES = {"transactions": total, "revenue": money_total}
_BUYER = ("client_id", "is_known", "buyer_id")
_ORDER = ("started_at", "session_id")


def get_conversion_path_sessions(web_hits: DataFrame) -> DataFrame:
    """Return the sessions on any conversion path, each with its buyer, channel, `transactions` and `revenue`."""
    purchases = deduplicate_by_id(
        web_hits.filter(col("hit_type") == "transaction"),
        "hit_id",
        *SESSION_KEYS,
        "revenue",
    )
    conversions = purchases.groupBy(*SESSION_KEYS).agg(
        count("*").alias("transactions"), money_total("revenue").alias("revenue")
    )
    buyer_cols = {
        "is_known": col("visitor_id").isNotNull(),
        "buyer_id": coalesce("visitor_id", "session_id"),
    }
    session_starts = get_session_starts(
        web_hits, ["visitor_id", *CHANNEL_COLUMNS], {}
    ).withColumns(buyer_cols)
    sessions = session_starts.select(*_BUYER, *_ORDER, *CHANNEL_COLUMNS).join(
        conversions, list(SESSION_KEYS), "left"
    )
    sessions = materialize(
        sessions.withColumns(
            {name: coalesce(name, lit(0)) for name in _AMOUNT_AGGREGATES}
        ),
        "sessions",
    )
    last_conversions = (
        sessions.filter("transactions > 0")
        .groupBy(*_BUYER)
        .agg(F.max(struct(*_ORDER)).alias("last_sale"))
    )
    return (
        join_lookup(sessions, last_conversions, _BUYER)
        .filter(struct(*_ORDER) <= col("last_sale"))
        .drop("last_sale")
    )


def compute_channel_attribution(web_hits: DataFrame) -> DataFrame:
    """Attribute each client's transactions and revenue, including refunds, to channels using three models.

    `first_` (first-touch) credits the first session of the path, `last_` (last-touch) credits the converting session,
    and `linear_` splits the credit equally across the path. Every channel on a path gets a row, even if a model
    gives it no credit.
    """
    path_length = col("row_index") + 1
    shares = {
        f"{name}_share": col(name).cast("double") / path_length
        for name in _AMOUNT_AGGREGATES
    }
    touchpoints = add_row_index(
        get_conversion_path_sessions(web_hits), _BUYER, _ORDER
    ).withColumns(shares)
    touchpoints = add_reverse_cumulative_sums(
        touchpoints,
        _BUYER,
        ["row_index"],
        {f"later_{name}": name for name in (*_AMOUNT_AGGREGATES, *shares)},
    )
    credit_aggs = {}
    for name, agg_func in _AMOUNT_AGGREGATES.items():
        credit_aggs[f"first_{name}"] = agg_func(
            when(path_length == 1, col(f"later_{name}"))
        )
        credit_aggs[f"last_{name}"] = agg_func(name)
        credit_aggs[f"linear_{name}"] = F.sum(f"later_{name}_share")
    return touchpoints.groupBy("client_id", *CHANNEL_COLUMNS).agg(
        *alias_columns(credit_aggs)
    )
