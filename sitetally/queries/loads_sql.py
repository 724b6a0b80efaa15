"""DuckDB SQL equivalents of the queries in `loads`."""

from sitetally.operators.rank_specs import KEYWORD, KEYWORD_GROUP
from sitetally.queries.registries_sql import RANK_ENTRIES_CTE, TRAFFIC_SETUP_CTE
from sitetally.queries.responses_sql import (
    PERIODS_CTE,
    PULLS_CTE,
    SEARCH_FIELD_EXPRS,
    TRAFFIC_FIELD_EXPRS,
    rank_fields_sql,
)
from sitetally.queries.shared_sql import RUN_DATE_EXPR


def _rank_rows_cte(dataset: str) -> str:
    return f"""{dataset}_rows AS (
    SELECT DISTINCT sql_table_name, client_id, 'auto' AS input_type, {RUN_DATE_EXPR} AS time_stamp, account_id,
           {rank_fields_sql(dataset)}
    FROM rank_elements JOIN periods USING (grain, period)
    WHERE dataset = '{dataset}' AND period > start_period::VARCHAR AND period <= end_period::VARCHAR)"""


LOADS_CTE = f"""WITH RECURSIVE {TRAFFIC_SETUP_CTE}, {RANK_ENTRIES_CTE}, {PULLS_CTE}, {PERIODS_CTE},
chosen AS (
    SELECT feed, client_id, if(feed = 'search', 'search_pages', sql_table_name) AS sql_table_name,
           report_date AS date, max(pull_id) AS pull_id
    FROM pulls WHERE complete GROUP BY 1, 2, 3, 4),
days AS (
    SELECT *, min(date) FILTER (pull_id IS NULL OR status <> 'ready') OVER entry AS error_date
    FROM pending
    LEFT JOIN chosen USING (feed, client_id, sql_table_name, date)
    LEFT JOIN (SELECT 'traffic' AS feed, client_id, sql_table_name, status FROM setup)
        USING (feed, client_id, sql_table_name)
    WINDOW entry AS (PARTITION BY feed, client_id, sql_table_name)),
loaded_days AS (FROM days WHERE error_date IS NULL OR date < error_date),
elements AS (SELECT pull_id, unnest(elements) AS element FROM used_pages),
search_rows AS (
    SELECT DISTINCT client_id, 'auto' AS input_type, {RUN_DATE_EXPR} AS time_stamp, date, {SEARCH_FIELD_EXPRS}
    FROM loaded_days JOIN elements USING (pull_id) WHERE feed = 'search' AND pagepath IS NOT NULL),
traffic_rows AS (
    SELECT DISTINCT sql_table_name, client_id, site_url, date, {TRAFFIC_FIELD_EXPRS}
    FROM loaded_days JOIN setup USING (client_id, sql_table_name) JOIN elements USING (pull_id) WHERE feed = 'traffic'),
rank_pulls AS (
    SELECT client_id, account_id, sql_table_name, max(pull_id) AS pull_id
    FROM pulls WHERE complete AND feed = 'rank' GROUP BY ALL),
rank_elements AS (
    SELECT *, dimensions || measures AS listed, element ->> 'time' AS period
    FROM rank_entries JOIN rank_pulls USING (client_id, account_id, sql_table_name) JOIN elements USING (pull_id)
    WHERE status = 'due'),
{_rank_rows_cte(KEYWORD)},
{_rank_rows_cte(KEYWORD_GROUP)},
all_rows AS (
    SELECT 'search' AS feed, 'search_pages' AS sql_table_name, client_id, NULL AS account_id, date FROM search_rows
    UNION ALL SELECT 'traffic', sql_table_name, client_id, NULL, date FROM traffic_rows
    UNION ALL SELECT 'rank', sql_table_name, client_id, account_id, time FROM keyword_rows
    UNION ALL SELECT 'rank', sql_table_name, client_id, account_id, time FROM keywordgroup_rows)"""

SEARCH_DAILY_LOAD = f"{LOADS_CTE} SELECT * FROM search_rows"
TRAFFIC_DAILY_LOAD = f"{LOADS_CTE} SELECT * FROM traffic_rows"
RANK_KEYWORD_LOAD = f"{LOADS_CTE} SELECT * FROM keyword_rows"
RANK_GROUP_LOAD = f"{LOADS_CTE} SELECT * FROM keywordgroup_rows"

ALL_FEEDS_RUN = f"""{LOADS_CTE}
SELECT feed, sql_table_name, count(DISTINCT client_id) AS client_count, count(*) AS row_count,
       min(date) AS first_date, max(date) AS last_date
FROM all_rows GROUP BY ALL"""

SEARCH_LOAD_RESTART = f"""{LOADS_CTE},
stops AS (SELECT DISTINCT client_id, error_date FROM days WHERE feed = 'search')
SELECT client_id,
       coalesce(max(date) FILTER (error_date IS NULL OR (error_date >= {RUN_DATE_EXPR} - 4 AND date < {RUN_DATE_EXPR} - 4)),
                mark) AS mark,
       count(date) AS row_count, count(DISTINCT date) AS day_count,
       coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(impressions), 0)::BIGINT AS impressions
FROM search_entries LEFT JOIN stops USING (client_id) LEFT JOIN search_rows USING (client_id)
GROUP BY client_id, search_entries.mark"""

RANK_MARK_ADVANCE = f"""{LOADS_CTE}
SELECT client_id, account_id, sql_table_name, mark AS old_mark, max(date) AS latest_time,
       coalesce(latest_time, mark) AS new_mark, new_mark IS DISTINCT FROM mark AS advanced
FROM rank_entries LEFT JOIN all_rows USING (client_id, account_id, sql_table_name) GROUP BY 1, 2, 3, 4"""

TRAFFIC_FAILURE_ISOLATION = f"""{LOADS_CTE},
progress AS (
    SELECT client_id, sql_table_name, min(error_date) AS stopped_on,
           count(*) FILTER (error_date IS NULL OR date < error_date) AS day_count
    FROM days WHERE feed = 'traffic' GROUP BY ALL),
received AS (
    SELECT client_id, sql_table_name, count(*) AS row_count, max(date) AS newest FROM traffic_rows GROUP BY ALL),
outcome AS (
    SELECT *, if(mark IS NULL OR status = 'unknown_table', {RUN_DATE_EXPR}, stopped_on) AS error_date
    FROM setup LEFT JOIN progress USING (client_id, sql_table_name)
    LEFT JOIN received USING (client_id, sql_table_name))
SELECT client_id, sql_table_name, if(error_date IS NULL, 'Complete', 'Error') AS status, error_date,
       coalesce(day_count, 0) AS days_loaded, coalesce(row_count, 0) AS rows_loaded,
       if(error_date IS NULL, coalesce(newest, mark), mark) AS new_mark
FROM outcome"""

SEARCH_LOAD_AUDIT_LOG = f"""{LOADS_CTE}
SELECT client_id, date, start_row, sql_table_name AS table_name, 'Complete' AS status, row_count,
       (sum(row_count) OVER (PARTITION BY client_id, date ORDER BY start_row))::BIGINT AS rows_so_far
FROM loaded_days JOIN used_pages USING (pull_id) WHERE feed = 'search' AND row_count > 0
UNION ALL
SELECT client_id, date, 0, sql_table_name, 'Error', 0, 0 FROM days WHERE feed = 'search' AND date = error_date
UNION ALL
SELECT client_id, {RUN_DATE_EXPR}, 0, sql_table_name, 'Error', 0, 0 FROM search_entries WHERE mark IS NULL"""

_VERSIONS_CTE = f"""{LOADS_CTE},
versions AS (
    SELECT client_id, report_date AS date, min(pull_id) AS first_pull, max(pull_id) AS pull_id
    FROM pulls WHERE feed = 'search' AND complete AND report_date IS NOT NULL GROUP BY ALL),
version_rows AS (SELECT DISTINCT pull_id, {SEARCH_FIELD_EXPRS} FROM elements WHERE pagepath IS NOT NULL)"""

SEARCH_RESTATEMENT_CHANGES = f"""{_VERSIONS_CTE}
SELECT movement, client_id, date, version_rows.*
FROM (SELECT unnest(['left', 'entered']) AS movement, client_id, date, unnest([first_pull, v.pull_id]) AS pull_id
      FROM versions v WHERE first_pull != v.pull_id)
JOIN version_rows USING (pull_id)"""

SEARCH_RESTATEMENT_MERGE = f"""{_VERSIONS_CTE}
SELECT client_id, date, r.*,
       CASE WHEN first_pull = r.pull_id THEN 'kept'
            WHEN EXISTS (FROM version_rows f WHERE f.pull_id = first_pull AND f.pagepath = r.pagepath) THEN 'updated'
            ELSE 'added' END AS change
FROM versions JOIN version_rows r USING (pull_id)"""
