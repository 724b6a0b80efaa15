"""DuckDB SQL equivalents of the queries in `ranks`, except for the classifier."""

from sitetally.operators.rank_specs import KEYWORD, KEYWORD_GROUP, MEASURE_TYPES
from sitetally.queries.registries_sql import RANK_ENTRIES_CTE
from sitetally.queries.shared_sql import RANK_OBSERVATIONS_CTE, RUN_DATE_EXPR

SERIES_KEYS = "client_id, domain, keyword, device_code, engine_code"
ORDER_BY_LATEST_OBSERVATION = "ORDER BY ts DESC, observation_id DESC"
STANDARD_ENGINE_FILTER = "device_code IN (1, 2, 3) AND engine_code IN (34, 35, 36, 111, 112, 114, 150, 153, 156, 167, 175)"

WEEKLY_RANKS_CTE = f"""{RANK_OBSERVATIONS_CTE},
memberships AS (SELECT DISTINCT * FROM keyword_groups WHERE keywordgroup IS NOT NULL),
weekly AS (
    SELECT *, date_trunc('week', ts)::DATE AS week_start FROM checks
    QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS}, week_start {ORDER_BY_LATEST_OBSERVATION}) = 1)"""

PENDING_OBSERVATIONS_CTE = f"""{WEEKLY_RANKS_CTE}, {RANK_ENTRIES_CTE},
pending_checks AS (
    SELECT *, date_trunc(unit, ts)::DATE AS time FROM rank_entries JOIN checks USING (client_id)
    WHERE status = 'due' AND time > mark AND time < date_trunc(unit, {RUN_DATE_EXPR}))"""


def visits(rank_col: str) -> str:
    ctr_basis_points = f"30 * (11 - {rank_col}) * (11 - {rank_col})"
    return f"coalesce(sum(search_volume * {ctr_basis_points}) FILTER ({rank_col} BETWEEN 1 AND 10), 0) / 10000"


_SUMMARY_AGGS = "count(*) AS keyword_count, avg(rank) AS avg_rank, avg(blended_rank) AS avg_blended_rank"
_DISTRIBUTION_AGGS = """count(*) FILTER (rank BETWEEN 1 AND 10) AS rank_p1,
    count(*) FILTER (rank BETWEEN 11 AND 20) AS rank_p2,
    count(*) FILTER (rank BETWEEN 21 AND 30) AS rank_p3,
    count(*) FILTER (blended_rank BETWEEN 1 AND 10) AS blended_rank_p1,
    count(*) FILTER (blended_rank BETWEEN 11 AND 20) AS blended_rank_p2,
    count(*) FILTER (blended_rank BETWEEN 21 AND 30) AS blended_rank_p3,
    count(*) FILTER (blended_rank BETWEEN 31 AND 100) AS blended_rank_p4_p10,
    count(*) FILTER (blended_rank BETWEEN 2 AND 5) AS blended_pos_band_2,
    count(*) FILTER (blended_rank BETWEEN 11 AND 15) AS blended_pos_band_4"""
_VISIT_AGGS = (
    f"{visits('rank')} AS est_visits, {visits('blended_rank')} AS est_blended_visits"
)
_FEATURE_AGGS = """count(*) FILTER (list_count(features_held) > 0) AS universal_all_p1_space,
    count(*) FILTER ('carousel' IN features_held) AS universal_carousel_p1_space,
    count(*) FILTER ('images' IN features_held) AS universal_images_p1_space,
    count(*) FILTER ('local_3pack' IN features_held) AS universal_local_3pack_p1_space,
    count(*) FILTER ('local_3pack' IN features_shown AND ('local_3pack' IN features_held) IS NOT TRUE)
        AS universal_local_3pack_p1_opportunity,
    count(*) FILTER ('quick_answers' IN features_held) AS universal_quick_answers_p1_space,
    count(*) FILTER ('videos' IN features_held) AS universal_videos_p1_space"""


def _group_report_sql(agg_exprs: str) -> str:
    return f"""WITH {WEEKLY_RANKS_CTE}
SELECT client_id, domain, keywordgroup, device_code, engine_code, week_start, {agg_exprs}
FROM weekly JOIN memberships USING (client_id, keyword) GROUP BY ALL"""


def _spec_report_sql(dataset: str, source_cte: str) -> str:
    measure_exprs = ", ".join(
        f"CASE WHEN '{name}' IN measures THEN {name} END AS {name}"
        for name in MEASURE_TYPES[dataset]
    )
    return f"""WITH {PENDING_OBSERVATIONS_CTE},
kept AS (
    FROM pending_checks
    WHERE dataset = '{dataset}' AND coalesce(list_bool_and([
        coalesce(CASE f ->> 0 WHEN 'domain' THEN (f ->> 1) = 'eq' AND (f ->> 2) = domain
                 WHEN 'search_engine' THEN list_contains(TRY_CAST(f ->> 1 AS INT[][]), [device_code, engine_code])
                 END, false)
        FOR f IN json_extract(spec, '$.filter[*]')]), true)
    QUALIFY row_number() OVER (PARTITION BY sql_table_name, account_id, {SERIES_KEYS}, time {ORDER_BY_LATEST_OBSERVATION}) = 1),
grouped AS (
    SELECT sql_table_name, client_id, account_id, measures, domain, keywordgroup, device_code, engine_code, time,
           {_SUMMARY_AGGS}, {_DISTRIBUTION_AGGS}, {_VISIT_AGGS}, {_FEATURE_AGGS}
    FROM kept JOIN memberships USING (client_id, keyword) GROUP BY ALL)
SELECT sql_table_name, client_id, 'auto' AS input_type, {RUN_DATE_EXPR} AS time_stamp, account_id,
       domain, {dataset}, device_code, engine_code, time, {measure_exprs}
FROM {source_cte}"""


KEYWORD_RANK_REPORT = f"""WITH {RANK_OBSERVATIONS_CTE}
SELECT {SERIES_KEYS}, date_trunc('month', ts)::DATE AS month_start,
       domain_raw_name, device, search_engine, rank, blended_rank, search_volume
FROM checks WHERE {STANDARD_ENGINE_FILTER}
QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS}, month_start {ORDER_BY_LATEST_OBSERVATION}) = 1"""

KEYWORD_GROUP_SUMMARY = _group_report_sql(_SUMMARY_AGGS)
RANK_DISTRIBUTION = _group_report_sql(_DISTRIBUTION_AGGS)
ESTIMATED_VISITS = _group_report_sql(_VISIT_AGGS)
RESULT_FEATURE_PRESENCE = _group_report_sql(_FEATURE_AGGS)
KEYWORD_SPEC_REPORT = _spec_report_sql(KEYWORD, "kept")
KEYWORD_GROUP_SPEC_REPORT = _spec_report_sql(KEYWORD_GROUP, "grouped")

RANK_MOVEMENT = f"""WITH {WEEKLY_RANKS_CTE},
earlier AS (SELECT {SERIES_KEYS}, week_start + 7 AS week_start, rank AS previous_rank, true AS checked FROM weekly)
SELECT {SERIES_KEYS}, strftime(week_start, '%G%V')::INT AS week_key, rank, previous_rank, previous_rank - rank AS gain,
       CASE WHEN checked IS NULL THEN 'unchecked' WHEN rank IS NULL AND previous_rank IS NULL THEN 'unranked'
            WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'dropped'
            WHEN gain > 0 THEN 'up' WHEN gain < 0 THEN 'down' ELSE 'same' END AS status
FROM weekly LEFT JOIN earlier USING ({SERIES_KEYS}, week_start)"""

SHARE_OF_VOICE = f"""WITH {WEEKLY_RANKS_CTE}
SELECT *, est_visits / nullif(sum(est_visits) OVER (PARTITION BY client_id, week_start), 0) AS share,
       (rank() OVER (PARTITION BY client_id, week_start ORDER BY est_visits DESC))::INT AS place
FROM (SELECT client_id, week_start, domain, {visits("rank")} AS est_visits FROM weekly GROUP BY ALL)"""
