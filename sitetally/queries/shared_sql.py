"""DuckDB common table expressions (CTEs) shared across the SQL modules.

The SQL is written for readability and is not optimized for performance.
"""

from sitetally.queries.defaults import RUN_DATE

RUN_DATE_EXPR = f"DATE '{RUN_DATE}'"

WATERMARK_EXPR = r"""CASE WHEN regexp_full_match(last_pull_date, '\d{4}-\d{1,2}-\d{1,2}')
    THEN TRY_CAST(last_pull_date AS DATE) END"""

SEARCH_METRIC_AGGS = """sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
    sum(clicks) / nullif(sum(impressions), 0) AS ctr,
    sum(position * impressions) / nullif(sum(impressions), 0) AS position"""


def is_json_object_sql(expr: str) -> str:
    return f"coalesce(CASE WHEN json_valid({expr}) THEN json_type({expr}) = 'OBJECT' END, false)"


def term(expr: str) -> str:
    return rf"trim(regexp_replace(lower({expr}), '[ \t\n\v\f\r]+', ' ', 'g'), ' ')"


def _deduplicated_utc_cte(cte_name: str, table: str) -> str:
    return f"""{cte_name} AS (
    SELECT DISTINCT * REPLACE (timezone('UTC', ts) AS ts, timezone('UTC', received_at) AS received_at) FROM {table})"""


SEARCHES_CTE = _deduplicated_utc_cte("searches", "search_log")
HITS_CTE = _deduplicated_utc_cte("hits", "web_hits")
RANK_OBSERVATIONS_CTE = _deduplicated_utc_cte("checks", "rank_observations")

LIST_RESPONSES_CTE = f"""listings AS MATERIALIZED (
    SELECT * FROM list_responses WHERE http_status = 200 AND {is_json_object_sql("body")})"""
ORDER_BY_LATEST_RESPONSE = "ORDER BY fetched_at DESC, response_id DESC"
