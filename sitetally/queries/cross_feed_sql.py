"""DuckDB reference SQL for the `cross_feed` queries."""

from sitetally.queries.ranks_sql import (
    ORDER_BY_LATEST_OBSERVATION,
    SERIES_KEYS,
    WEEKLY_RANKS_CTE,
    visits,
)
from sitetally.queries.shared_sql import (
    RANK_OBSERVATIONS_CTE,
    HITS_CTE,
    WATERMARK_EXPR,
    SEARCH_METRIC_AGGS,
    SEARCHES_CTE,
    RUN_DATE_EXPR,
    term,
)
from sitetally.queries.traffic_sql import SESSIONS

_CLIENT_DOMAINS_CTE = r"""owners AS (
    SELECT client_id, regexp_extract(site_url, '//(?:www\.)?([^/]*)', 1) AS own_domain FROM search_registry)"""


def _url_path_sql(url_expr: str) -> str:
    return f"coalesce(nullif(regexp_extract({url_expr}, '^(?:https?://[^/?#]*)?([^?#]*)', 1), ''), '/')"


def _feed_coverage_sql(feed: str, log_table: str) -> str:
    return f"""
SELECT '{feed}' AS feed, client_id, coalesce(entries, 0) AS entry_count, coalesce(logged, 0) AS row_count,
       oldest_mark, last_data_date,
       CASE WHEN entries IS NULL THEN 'unregistered' WHEN logged IS NULL THEN 'no_data' ELSE 'ok' END AS status
FROM (SELECT client_id, count(*) AS entries, min({WATERMARK_EXPR}) AS oldest_mark
      FROM (SELECT DISTINCT * FROM {feed}_registry) GROUP BY ALL)
FULL JOIN (SELECT client_id, count(*) AS logged, max(ts)::DATE AS last_data_date FROM {log_table} GROUP BY ALL)
USING (client_id)"""


LANDING_PAGE_SEARCH_TRAFFIC = f"""WITH {SESSIONS}, {SEARCHES_CTE},
searched AS (
    SELECT client_id, date_trunc('week', ts)::DATE AS week_start, {_url_path_sql("page")} AS path, {SEARCH_METRIC_AGGS}
    FROM searches WHERE page IS NOT NULL GROUP BY ALL),
landed AS (
    SELECT client_id, date_trunc('week', date)::DATE AS week_start, {_url_path_sql("landing_page")} AS path,
           count(*) AS sessions, count(*) FILTER (is_bounce) AS bounces, sum(transactions) AS transactions,
           sum(revenue) AS revenue
    FROM sessions WHERE medium = 'organic' AND landing_page IS NOT NULL GROUP BY ALL)
SELECT client_id, week_start, path, coalesce(s.clicks, 0) AS clicks, coalesce(s.impressions, 0) AS impressions,
       coalesce(l.sessions, 0) AS sessions, coalesce(l.bounces, 0) AS bounces,
       coalesce(l.transactions, 0)::BIGINT AS transactions, coalesce(l.revenue, 0)::DECIMAL(28, 2) AS revenue,
       coalesce(l.sessions, 0) / nullif(s.clicks, 0) AS sessions_per_click
FROM searched s FULL JOIN landed l USING (client_id, week_start, path)"""

CLIENT_WEEKLY_SCORECARD = f"""WITH {SESSIONS}, {SEARCHES_CTE}, {WEEKLY_RANKS_CTE}, {_CLIENT_DOMAINS_CTE},
t AS (
    SELECT client_id, date_trunc('week', date)::DATE AS week_start, count(*) AS sessions, sum(revenue) AS revenue
    FROM sessions GROUP BY ALL),
s AS (SELECT client_id, date_trunc('week', ts)::DATE AS week_start, {SEARCH_METRIC_AGGS} FROM searches GROUP BY ALL),
r AS (
    SELECT client_id, week_start, count(DISTINCT keyword) AS keywords,
           count(DISTINCT keyword) FILTER (domain = own_domain AND rank BETWEEN 1 AND 10) AS on_page_one
    FROM weekly LEFT JOIN owners USING (client_id) GROUP BY ALL)
SELECT client_id, week_start, coalesce(t.sessions, 0) AS sessions, coalesce(t.revenue, 0)::DECIMAL(28, 2) AS revenue,
       coalesce(s.clicks, 0) AS clicks, coalesce(s.impressions, 0) AS impressions, coalesce(r.keywords, 0) AS keywords,
       CASE WHEN own_domain IS NOT NULL THEN coalesce(on_page_one, 0) END AS page_one_keywords
FROM t FULL JOIN s USING (client_id, week_start) FULL JOIN r USING (client_id, week_start)
LEFT JOIN owners USING (client_id) WHERE week_start + 6 < {RUN_DATE_EXPR}"""

UNTRACKED_QUERIES = f"""WITH {SEARCHES_CTE},
tracked AS (SELECT client_id, {term("keyword")} AS term FROM rank_observations),
terms AS (
    SELECT client_id, {term("query")} AS term, {SEARCH_METRIC_AGGS}, count(DISTINCT query) AS spellings FROM searches GROUP BY ALL)
SELECT * EXCLUDE (ctr)
FROM terms SEMI JOIN tracked any_keyword USING (client_id) ANTI JOIN tracked USING (client_id, term)
WHERE term <> '' AND clicks > 0"""

KEYWORD_RANK_VS_SEARCH = f"""WITH {SEARCHES_CTE}, {RANK_OBSERVATIONS_CTE}, {_CLIENT_DOMAINS_CTE},
totals AS (
    SELECT client_id, ts::DATE AS date, {term("query")} AS term,
           list_position(['desktop', 'mobile', 'tablet'], device) AS device_code, {SEARCH_METRIC_AGGS}
    FROM searches GROUP BY ALL),
own AS (SELECT *, {term("keyword")} AS term FROM checks JOIN owners USING (client_id) WHERE domain = own_domain)
SELECT client_id, date, term, device_code, clicks, impressions, position, ts::DATE AS observed_date, rank
FROM totals JOIN own USING (client_id, term, device_code) WHERE ts::DATE <= date
QUALIFY row_number() OVER (PARTITION BY client_id, date, term, device_code {ORDER_BY_LATEST_OBSERVATION}) = 1"""

CLIENT_FEED_COVERAGE = f"""WITH {SEARCHES_CTE}, {HITS_CTE}, {RANK_OBSERVATIONS_CTE}
{_feed_coverage_sql("search", "searches")} UNION ALL {_feed_coverage_sql("traffic", "hits")} UNION ALL {_feed_coverage_sql("rank", "checks")}"""

LATE_DATA_LOSS = f"""WITH {SEARCHES_CTE}, {HITS_CTE},
lags AS (
    SELECT *, received_at::DATE - ts::DATE AS lag
    FROM (SELECT 'search' AS feed, client_id, ts, received_at FROM searches
          UNION ALL SELECT 'traffic', client_id, ts, received_at FROM hits))
SELECT feed, client_id, count(*) AS row_count, count(*) FILTER (lag >= 2) AS late_rows,
       late_rows / row_count AS late_share, count(DISTINCT ts::DATE) FILTER (lag >= 2) AS late_days,
       max(lag)::INT AS max_lag_days
FROM lags GROUP BY 1, 2"""

EXAMPLE_REPORT_CELLS = f"""WITH {SESSIONS}, {SEARCHES_CTE}, {WEEKLY_RANKS_CTE},
monthly AS (
    SELECT *, date_trunc('month', ts)::DATE AS month FROM checks
    QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS}, month {ORDER_BY_LATEST_OBSERVATION}) = 1),
reports AS (
    SELECT 'buyers_by_channel' AS report, client_id, 'week' AS grain, date_trunc('week', date)::DATE AS period_start,
           json_object('medium', medium, 'device', device) AS dimensions,
           ['sessions', 'pageviews', 'revenue', 'refunds'] AS measures,
           [count(DISTINCT session_id), count(*) FILTER (hit_type = 'pageview'),
            coalesce(sum(revenue) FILTER (hit_type = 'transaction'), 0),
            count(*) FILTER (hit_type = 'transaction' AND revenue < 0)]::DOUBLE[] AS figures
    FROM placed SEMI JOIN (FROM hits WHERE hit_type = 'transaction') USING (client_id, session_id)
    WHERE device IN ('mobile', 'tablet') GROUP BY ALL
    UNION ALL
    SELECT 'demand_by_result_page', client_id, 'month', date_trunc('month', ts)::DATE,
           json_object('device', device, 'result_page', ceil(position / 10)::BIGINT),
           ['clicks', 'impressions', 'ctr', 'query_count'],
           [sum(clicks), sum(impressions), sum(clicks) / sum(impressions), count(DISTINCT query)]
    FROM searches WHERE impressions > 0 GROUP BY ALL
    UNION ALL
    SELECT 'desktop_group_visibility', client_id, 'month', month,
           json_object('domain', domain, 'keywordgroup', keywordgroup),
           ['keyword_count', 'rank_p1', 'est_visits', 'best_rank'],
           [count(*), count(*) FILTER (rank BETWEEN 1 AND 10), {visits("rank")}, min(rank)]
    FROM monthly JOIN memberships USING (client_id, keyword) WHERE device_code = 1 GROUP BY ALL)
SELECT report, client_id, grain, period_start, dimensions::VARCHAR AS dimensions,
       unnest(measures) AS measure, unnest(figures) AS value
FROM reports WHERE period_start < date_trunc(grain, {RUN_DATE_EXPR})"""
