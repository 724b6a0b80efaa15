"""DuckDB SQL equivalents of the queries in `traffic`, except approximate and model-based queries."""

from sitetally.queries.registries_sql import DEFINITIONS_CTE, PENDING_DAYS_CTE
from sitetally.queries.shared_sql import HITS_CTE, RUN_DATE_EXPR

_TOTALS = """count(*) FILTER (hit_type = 'goal') AS goal_completions,
    count(*) FILTER (hit_type = 'pageview') AS pageviews, coalesce(sum(seconds), 0)::BIGINT AS time_on_page,
    count(*) FILTER (hit_type = 'transaction') AS transactions,
    coalesce(sum(revenue) FILTER (hit_type = 'transaction'), 0)::DECIMAL(28, 2) AS revenue"""

_METRICS = f"""count(DISTINCT session_id) AS sessions, count(DISTINCT session_id) FILTER (hit_count = 1) AS bounces,
    {_TOTALS}"""

SESSIONS = f"""{HITS_CTE},
placed AS (
    SELECT * REPLACE (first(device) OVER whole AS device), (first(ts) OVER whole)::DATE AS date,
           first(page) OVER whole AS landing_page, count(*) OVER whole AS hit_count,
           row_number() OVER alike AS place,
           CASE WHEN hit_type = 'pageview' THEN (epoch_us(lead(ts) OVER alike) - epoch_us(ts)) // 1000000 END AS seconds
    FROM hits
    WINDOW whole AS (PARTITION BY client_id, session_id ORDER BY ts, hit_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING),
           alike AS (PARTITION BY client_id, session_id, hit_type ORDER BY ts, hit_id)),
sessions AS (
    SELECT client_id, session_id, first(visitor_id ORDER BY ts, hit_id) AS visitor_id, date,
           min(ts) AS started_at, max(ts) AS ended_at, device, first(source ORDER BY ts, hit_id) AS source,
           first(medium ORDER BY ts, hit_id) AS medium, landing_page, last(page ORDER BY ts, hit_id) AS exit_page,
           hit_count, hit_count = 1 AS is_bounce, {_TOTALS}
    FROM placed GROUP BY ALL)"""

TRAFFIC_SESSIONS = f"""WITH {SESSIONS}
SELECT * EXCLUDE (goal_completions, time_on_page, transactions, revenue),
       goal_completions, transactions, time_on_page, revenue
FROM sessions"""

_REPORT = f"WITH {SESSIONS} SELECT client_id, date, device, landing_page, {_METRICS} FROM placed"

TRAFFIC_REPORT = f"{_REPORT} GROUP BY ALL"
TRAFFIC_REPORT_FILTERED = (
    f"{_REPORT} WHERE source = 'search' AND medium = 'organic' GROUP BY ALL"
)
TRAFFIC_REPORT_SEGMENTED = f"""{_REPORT}
SEMI JOIN (FROM hits WHERE medium = 'referral') USING (client_id, session_id) GROUP BY ALL"""


def _report_as_of_sql(day: str) -> str:
    sessions_cte = SESSIONS.replace("FROM hits", f"FROM hits WHERE received_at < {day}")
    return f"""(WITH {sessions_cte}
    SELECT client_id, date, device, landing_page, {_METRICS} FROM placed WHERE date < {day} GROUP BY ALL)"""


_FIGURES = (
    "sessions",
    "bounces",
    "goal_completions",
    "pageviews",
    "time_on_page",
    "transactions",
    "revenue",
)

TRAFFIC_LATE_HIT_REPAIR = f"""
SELECT client_id, date, device, landing_page,
       {", ".join(f"coalesce(max({metric}) FILTER (run = 2), 0) AS {metric}" for metric in _FIGURES)},
       CASE WHEN min(run) = 2 THEN 'added' WHEN max(run) = 1 THEN 'removed'
            WHEN count(DISTINCT ({", ".join(_FIGURES)})) = 2 THEN 'updated' ELSE 'kept' END AS change
FROM (SELECT 1 AS run, * FROM {_report_as_of_sql(f"{RUN_DATE_EXPR} - 7")} UNION ALL SELECT 2, * FROM {_report_as_of_sql(RUN_DATE_EXPR)})
GROUP BY client_id, date, device, landing_page"""


def _all_conditions_match_sql(conditions: str) -> str:
    return f"""coalesce(list_bool_and([
        fields[trim(split_part(c, '==', 1))] IS NOT DISTINCT FROM c[instr(c, '==') + 2:]
        FOR c IN string_split({conditions}, ';')]), true)"""


TRAFFIC_CATALOG_REPORTS = f"""WITH {SESSIONS}, {PENDING_DAYS_CTE}, {DEFINITIONS_CTE},
covered AS (
    SELECT *, replace(segments[len('sessions::condition::') + 1:], '%3D', '=') AS segment,
           MAP {{'ga:date': strftime(date, '%Y%m%d'), 'ga:deviceCategory': device, 'ga:landingPagePath': landing_page,
                 'ga:pagePath': page, 'ga:source': source, 'ga:medium': medium}} AS fields
    FROM pending JOIN definitions USING (sql_table_name) JOIN placed USING (client_id, date) WHERE feed = 'traffic'),
counted AS (
    FROM covered
    QUALIFY bool_or({_all_conditions_match_sql("segment")}) OVER (PARTITION BY sql_table_name, client_id, session_id)
        AND {_all_conditions_match_sql("filters")}),
report AS (
    SELECT metrics, sql_table_name, client_id, date,
           CASE WHEN 'ga:deviceCategory' IN dimensions THEN device END AS device,
           CASE WHEN 'ga:landingPagePath' IN dimensions THEN landing_page END AS landing_page,
           CASE WHEN 'ga:pagePath' IN dimensions THEN page END AS page,
           CASE WHEN 'ga:source' IN dimensions THEN source END AS source,
           CASE WHEN 'ga:medium' IN dimensions THEN medium END AS medium, {_METRICS}
    FROM counted GROUP BY ALL)
SELECT * EXCLUDE (metrics) REPLACE (
    CASE WHEN 'ga:sessions' IN metrics THEN sessions END AS sessions,
    CASE WHEN 'ga:bounces' IN metrics THEN bounces END AS bounces,
    CASE WHEN 'ga:goalCompletionsAll' IN metrics THEN goal_completions END AS goal_completions,
    CASE WHEN 'ga:pageviews' IN metrics THEN pageviews END AS pageviews,
    CASE WHEN 'ga:timeOnPage' IN metrics THEN time_on_page END AS time_on_page,
    CASE WHEN 'ga:transactions' IN metrics THEN transactions END AS transactions,
    CASE WHEN 'ga:transactionRevenue' IN metrics THEN revenue END AS revenue)
FROM report"""

TRAFFIC_PAGE_REPORT = f"""WITH {SESSIONS}
SELECT client_id, regexp_extract(page, '^[^?#]*') AS path, count(*) AS pageviews,
       count(DISTINCT session_id) AS sessions, count(*) FILTER (place = 1) AS entrances,
       count(*) FILTER (seconds IS NULL) AS exits, coalesce(sum(seconds), 0)::BIGINT AS time_on_page,
       time_on_page / nullif(pageviews - exits, 0) AS avg_time_on_page
FROM placed WHERE hit_type = 'pageview' GROUP BY 1, 2"""

TRAFFIC_MONTHLY_ROLLUP = f"""WITH {SESSIONS}
SELECT client_id, month_start, ['source', 'medium', NULL, 'total'][grouping(medium, source) + 1] AS level,
       medium, source, last_day(month_start) AS month_end, count(*) AS sessions,
       count(DISTINCT visitor_id) AS visitors, avg(is_bounce::INT) AS bounce_rate,
       sum(transactions)::BIGINT AS transactions, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM sessions WHERE last_day(date) < {RUN_DATE_EXPR})
GROUP BY client_id, month_start, ROLLUP (medium, source)"""

TRAFFIC_DAY_SPANS = f"""WITH {HITS_CTE},
spans AS (
    SELECT client_id, min(ts)::DATE AS date, max(ts)::DATE AS ended, max(received_at)::DATE AS arrived
    FROM hits GROUP BY client_id, session_id)
SELECT client_id, date, count(*) AS sessions, count(*) FILTER (ended > date) AS continued,
       max(ended) AS last_date, max(arrived) AS received
FROM spans GROUP BY ALL"""

CHANNEL_ATTRIBUTION = f"""WITH {SESSIONS},
paths AS (
    SELECT step.client_id, step.source, step.medium, sale.transactions, sale.revenue,
           row_number() OVER (path ORDER BY step.started_at, step.session_id) AS place, count(*) OVER path AS steps
    FROM sessions sale JOIN sessions step
      ON step.client_id = sale.client_id AND step.visitor_id IS NOT DISTINCT FROM sale.visitor_id
    WHERE sale.transactions > 0 AND (sale.visitor_id IS NOT NULL OR step.session_id = sale.session_id)
      AND (step.started_at, step.session_id) <= (sale.started_at, sale.session_id)
    WINDOW path AS (PARTITION BY sale.client_id, sale.session_id))
SELECT client_id, source, medium,
       sum(if(place = 1, transactions, 0))::BIGINT AS first_transactions,
       sum(if(place = steps, transactions, 0))::BIGINT AS last_transactions,
       sum(transactions / steps) AS linear_transactions,
       sum(if(place = 1, revenue, 0))::DECIMAL(28, 2) AS first_revenue,
       sum(if(place = steps, revenue, 0))::DECIMAL(28, 2) AS last_revenue,
       sum(revenue::DOUBLE / steps) AS linear_revenue
FROM paths GROUP BY ALL"""
