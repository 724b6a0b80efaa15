"""Tests for attributing transactions to marketing channels."""

from decimal import Decimal

from sitetally.operators.attribution import compute_channel_attribution
from sitetally.streaming.job import session_settings
from tests.building import make_input_df, hit
from tests.comparing import assert_rows


def make_transaction_hit(ts, revenue, **columns):
    return hit(
        ts, hit_type="transaction", revenue=revenue and Decimal(revenue), **columns
    )


def test_computes_first_touch_last_touch_and_linear_attribution(spark):
    hits = [
        hit("2020-01-01", session_id=9, medium="organic"),
        hit("2021-01-02", session_id=2, medium="referral"),
        *[
            make_transaction_hit(
                "2021-01-02 01:00", 60, session_id=2, medium="changed", visitor_id=5
            )
        ]
        * 2,
        make_transaction_hit("2021-01-02 02:00", None, session_id=2),
        make_transaction_hit("2021-01-02", -30, session_id=3),
        hit("2021-01-09", session_id=4, medium="afterwards"),
        hit("2021-01-01", session_id=5, medium="unrelated", visitor_id=None),
        make_transaction_hit(
            "2021-01-03", 7, session_id=1, medium="cpc", visitor_id=None
        ),
        hit("2019-01-01", session_id=9, medium="other client", client_id=2),
    ]
    assert_rows(
        compute_channel_attribution(make_input_df(spark, "web_hits", hits)).drop(
            "client_id", "source"
        ),
        [
            ("organic", 3, 0, 4 / 3, Decimal("30.00"), Decimal("0.00"), 20.0),
            ("referral", 0, 2, 4 / 3, Decimal("0.00"), Decimal("60.00"), 20.0),
            (None, 0, 1, 1 / 3, Decimal("0.00"), Decimal("-30.00"), -10.0),
            ("cpc", 1, 1, 1.0, Decimal("7.00"), Decimal("7.00"), 7.0),
        ],
    )


def test_skewed_visitor_is_attributed_across_partitions(spark):
    num_transactions = 20_000
    hits = [
        make_transaction_hit(
            "2021-01-01", 1, session_id=n, medium="first" if n == 1 else "later"
        )
        for n in range(1, num_transactions + 1)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        attribution_df = compute_channel_attribution(
            make_input_df(spark, "web_hits", hits)
        )
    first_session_credit = sum(
        1 / path_length for path_length in range(1, num_transactions + 1)
    )
    assert_rows(
        attribution_df.select(
            "medium", "first_transactions", "last_transactions", "linear_transactions"
        ),
        [
            ("first", num_transactions, 1, first_session_credit),
            ("later", 0, num_transactions - 1, num_transactions - first_session_credit),
        ],
    )
