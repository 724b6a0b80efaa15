"""Keyword and keyword-group reports computed from rank checks.

A series tracks one keyword's rank for one domain, device and engine. Each period uses the latest check of the
series in that period, even if the domain was unranked (a null rank).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    get,
    lag,
    lit,
    transform,
    try_divide,
    when,
)

from sitetally.functions.dates import (
    period_start_date,
    utc_date,
    utc_month,
    utc_week,
    week_key,
)
from sitetally.functions.measures import alias_columns, total
from sitetally.operators.joins import join_lookup
from sitetally.operators.rank_specs import (
    KEYWORD,
    MEASURE_TYPES,
    TIME_COLUMN,
    matches_filters,
)
from sitetally.operators.rows import latest

SERIES_KEYS = ("client_id", "domain", "keyword", "device_code", "engine_code")
GROUP_SERIES_KEYS = (
    "client_id",
    "domain",
    "keywordgroup",
    "device_code",
    "engine_code",
)
CHECK_ORDER = ("ts", "observation_id")
RANK_METRICS = ("rank", "blended_rank", "search_volume")
CHECK_RESULT_COLUMNS = (*RANK_METRICS, "features_shown", "features_held")

# The standard keyword report covers every combination of these devices and engines.
DEVICE_CODES = (1, 2, 3)
ENGINE_CODES = (34, 35, 36, 111, 112, 114, 150, 153, 156, 167, 175)
ENGINE_PAIRS = tuple(product(DEVICE_CODES, ENGINE_CODES))

# Rank ranges per result page, and the first-page SERP features that have dedicated measures.
RESULT_PAGES = {"p1": (1, 10), "p2": (11, 20), "p3": (21, 30)}
LATER_PAGES = {"p4_p10": (31, 100)}
SERP_FEATURES = ("carousel", "images", "local_3pack", "quick_answers", "videos")
BASIS_POINTS = 10_000


@dataclass(frozen=True)
class RankRules:
    """Configuration for the keyword-group measures."""

    # Click-through rate in basis points for each rank, starting at rank 1.
    click_curve: Sequence[int] = tuple(30 * (11 - rank) ** 2 for rank in range(1, 11))
    # Inclusive blended rank range for each position band.
    bands: Mapping[int, tuple[int, int]] = field(
        default_factory=lambda: {2: (2, 5), 4: (11, 15)}
    )

    def visit_points(self, rank_column: str) -> Column:
        """Sum the estimated visits for a group's keywords, in basis points to keep the sum exact."""
        return total(
            col("search_volume")
            * get(lit(list(self.click_curve)), col(rank_column) - 1)
        )


DEFAULT_RULES = RankRules()


def summary_measures() -> dict[str, Column]:
    return {
        "keyword_count": count("*"),
        "avg_rank": avg("rank"),
        "avg_blended_rank": avg("blended_rank"),
    }


def distribution_measures(rules: RankRules = DEFAULT_RULES) -> dict[str, Column]:
    rank = col("rank")
    blended_rank = col("blended_rank")
    return {
        **{
            f"rank_{page}": count_if(rank.between(*bounds))
            for page, bounds in RESULT_PAGES.items()
        },
        **{
            f"blended_rank_{page}": count_if(blended_rank.between(*bounds))
            for page, bounds in (RESULT_PAGES | LATER_PAGES).items()
        },
        **{
            f"blended_pos_band_{band}": count_if(blended_rank.between(*bounds))
            for band, bounds in rules.bands.items()
        },
    }


def visit_measures(rules: RankRules = DEFAULT_RULES) -> dict[str, Column]:
    return {
        "est_visits": rules.visit_points("rank") / BASIS_POINTS,
        "est_blended_visits": rules.visit_points("blended_rank") / BASIS_POINTS,
    }


def feature_measures() -> dict[str, Column]:
    """Count keywords where the domain owns a SERP feature (`space`) or only other domains do (`opportunity`)."""

    def has_feature(features_column: str, feature: str) -> Column:
        return coalesce(array_contains(features_column, feature), lit(False))

    measures = {"universal_all_p1_space": count(array_max("features_held"))}
    for feature in SERP_FEATURES:
        owns_feature = has_feature("features_held", feature)
        measures[f"universal_{feature}_p1_space"] = count_if(owns_feature)
        if feature == "local_3pack":
            measures[f"universal_{feature}_p1_opportunity"] = count_if(
                has_feature("features_shown", feature) & ~owns_feature
            )
    return measures


def group_measures(rules: RankRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return aggregate expressions for all keyword-group measures. They assume one check per keyword."""
    return (
        summary_measures()
        | distribution_measures(rules)
        | visit_measures(rules)
        | feature_measures()
    )


def filter_by_engine_pairs(
    observations: DataFrame, pairs: Sequence[tuple[int, int]] = ENGINE_PAIRS
) -> DataFrame:
    """Filter checks to the given (device, engine) pairs. Per-column IN filters allow predicate pushdown."""
    device = col("device_code")
    engine = col("engine_code")
    devices, engines = ({pair[index] for pair in pairs} for index in (0, 1))
    filtered_df = observations.filter(
        device.isin(sorted(devices)) & engine.isin(sorted(engines))
    )
    for device_code, engine_code in sorted(set(product(devices, engines)) - set(pairs)):
        filtered_df = filtered_df.filter(
            (device != device_code) | (engine != engine_code)
        )
    return filtered_df


def get_latest_checks(
    observations: DataFrame,
    *period_keys: Column | str,
    values: Sequence[str] = CHECK_RESULT_COLUMNS,
) -> DataFrame:
    """Return the `values` columns of the latest check per series and period."""
    return latest(observations, [*SERIES_KEYS, *period_keys], CHECK_ORDER, values)


def get_weekly_checks(
    observations: DataFrame, values: Sequence[str] = CHECK_RESULT_COLUMNS
) -> DataFrame:
    return get_latest_checks(
        observations, utc_week("ts").alias("week_start"), values=values
    )


def compute_monthly_keyword_ranks(
    observations: DataFrame, pairs: Sequence[tuple[int, int]] = ENGINE_PAIRS
) -> DataFrame:
    """Build the standard keyword report: ranks and search volume per series and month."""
    values = ("domain_raw_name", "device", "search_engine", *RANK_METRICS)
    return get_latest_checks(
        filter_by_engine_pairs(observations, pairs),
        utc_month("ts").alias("month_start"),
        values=values,
    )


def get_group_memberships(keyword_groups: DataFrame) -> DataFrame:
    """Return the distinct (client, keyword, group) rows, excluding null groups."""
    return keyword_groups.filter(col("keywordgroup").isNotNull()).distinct()


def join_keyword_groups(checks: DataFrame, keyword_groups: DataFrame) -> DataFrame:
    """Return one row per check and `keywordgroup` of its keyword. Ungrouped keywords are dropped."""
    return join_lookup(
        checks, get_group_memberships(keyword_groups), ["client_id", "keyword"]
    )


def build_weekly_group_report(
    observations: DataFrame,
    keyword_groups: DataFrame,
    measures: Mapping[str, Column],
    input_columns: Sequence[str] = CHECK_RESULT_COLUMNS,
) -> DataFrame:
    """Aggregate by domain, keyword group, device, engine and week. `input_columns` lists the columns `measures` read."""
    checks = join_keyword_groups(
        get_weekly_checks(observations, input_columns), keyword_groups
    )
    return checks.groupBy(*GROUP_SERIES_KEYS, "week_start").agg(
        *alias_columns(measures)
    )


def _is_pending() -> Column:
    return col(TIME_COLUMN).between(col("first_day"), col("last_day"))


def get_pending_observations(observations: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per check and `grain` where the period (`time`) is pending for any of the client's entries."""
    pending_ranges = entries.groupBy("client_id", "grain").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )
    period_start = period_start_date(utc_date("ts"), col("grain"))
    return (
        join_lookup(observations, pending_ranges, ["client_id"])
        .withColumn(TIME_COLUMN, period_start)
        .filter(_is_pending())
    )


def build_entry_reports(
    observations: DataFrame,
    keyword_groups: DataFrame,
    entries: DataFrame,
    dataset: str,
    rules: RankRules = DEFAULT_RULES,
) -> DataFrame:
    """Build one dataset's reports for the pending periods of all due entries, in a single pass over the checks.

    `entries` must have parsed filters. Filters only select whole series, so the report is computed once per client
    and grain, then filtered for each entry. Measures that an entry's spec does not request are null in its rows.
    """
    pending_df = get_pending_observations(observations, entries)
    period_keys = ("grain", TIME_COLUMN)
    if dataset == KEYWORD:
        series_keys = SERIES_KEYS
        report = get_latest_checks(pending_df, *period_keys, values=RANK_METRICS)
    else:
        checks = join_keyword_groups(
            get_latest_checks(pending_df, *period_keys), keyword_groups
        )
        series_keys = GROUP_SERIES_KEYS
        report = checks.groupBy(*GROUP_SERIES_KEYS, *period_keys).agg(
            *alias_columns(group_measures(rules))
        )
    measure_names = list(MEASURE_TYPES[dataset])
    requested_mask = transform(
        lit(measure_names), lambda name: array_contains("measures", name)
    )
    masked_measures = {
        name: when(col("is_listed")[index], col(name))
        for index, name in enumerate(measure_names)
    }
    return (
        join_lookup(
            report,
            entries.withColumn("is_listed", requested_mask),
            ["client_id", "grain"],
        )
        .filter(_is_pending() & matches_filters())
        .select(
            "sql_table_name",
            "account_id",
            *series_keys,
            TIME_COLUMN,
            *alias_columns(masked_measures),
        )
    )


def compute_rank_movement(observations: DataFrame) -> DataFrame:
    """Compare each series' weekly rank with the previous calendar week. A positive `gain` means the rank improved."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("week_start")
    has_previous_week = (
        lag("week_start").over(series_window).eqNullSafe(date_sub("week_start", 7))
    )
    rank = col("rank")
    previous_rank = when(has_previous_week, lag("rank").over(series_window))
    status = (
        when(~has_previous_week, "unchecked")
        .when(previous_rank.isNull() & rank.isNull(), "unranked")
        .when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "dropped")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return get_weekly_checks(observations, ["rank"]).select(
        *SERIES_KEYS,
        week_key(col("week_start")).alias("week_key"),
        "rank",
        previous_rank.alias("previous_rank"),
        (previous_rank - rank).alias("gain"),
        status.alias("status"),
    )


def compute_share_of_voice(
    observations: DataFrame, rules: RankRules = DEFAULT_RULES
) -> DataFrame:
    """Compute weekly estimated visits per tracked domain, with its share and rank among the client's domains."""
    points = col("points")
    week_window = Window.partitionBy("client_id", "week_start")
    return (
        get_weekly_checks(observations, ["rank", "search_volume"])
        .groupBy("client_id", "week_start", "domain")
        .agg(rules.visit_points("rank").alias("points"))
        .select(
            "client_id",
            "week_start",
            "domain",
            (points / BASIS_POINTS).alias("est_visits"),
            try_divide(points, F.sum(points).over(week_window)).alias("share"),
            F.rank().over(week_window.orderBy(points.desc())).alias("place"),
        )
    )
