import pytest
from pyspark.sql.functions import lit

from sitetally.operators import skew
from tests.comparing import assert_rows


@pytest.fixture
def rows(spark):
    """Return skewed data: a third of the rows have key -1, a third a null key, and the rest unique keys."""
    return spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )


def count_rows_by_route(df):
    routed_df = skew.transform_with_skew_split(
        df,
        ["key"],
        ordinary=lambda split_df: split_df.withColumn("route", lit("ordinary")),
        hot=lambda split_df: split_df.withColumn("route", lit("hot")),
    )
    return routed_df.groupBy("route").count()


def test_routes_only_hot_key_rows_to_hot_transform(rows):
    assert_rows(count_rows_by_route(rows), [("hot", 20_000), ("ordinary", 10_000)])
    assert_rows(count_rows_by_route(rows.filter("key > 0")), [("ordinary", 10_000)])


def test_key_below_share_threshold_is_hot_above_row_threshold(rows, monkeypatch):
    monkeypatch.setattr(skew, "HOT_SHARE", 0.9)
    assert_rows(count_rows_by_route(rows), [("ordinary", 30_000)])
    monkeypatch.setattr(skew, "HOT_ROWS", 5_000)
    assert_rows(count_rows_by_route(rows), [("hot", 20_000), ("ordinary", 10_000)])


def test_routes_all_rows_to_hot_transform_when_hot_key_limit_is_exceeded(
    rows, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert_rows(count_rows_by_route(rows), [("hot", 30_000)])


def test_empty_input_has_no_hot_keys(rows):
    assert skew.hot_keys(rows.limit(0), ["key"]) == []
