"""DuckDB SQL equivalents of the queries in `search`, except those that need similarity scoring or model fitting."""

from sitetally.functions.text import LOCAL_WORDS, QUESTION_WORDS
from sitetally.queries.registries_sql import SEARCH_ENTRIES_CTE
from sitetally.queries.shared_sql import (
    SEARCH_METRIC_AGGS,
    SEARCHES_CTE,
    RUN_DATE_EXPR,
    term,
)

QUERY_WORDS_EXPR = f"string_split({term('query')}, ' ')"
IS_LOCAL_EXPR = f"list_has_any({QUERY_WORDS_EXPR}, {list(LOCAL_WORDS)})::INT"
IS_QUESTION_EXPR = f"list_has_any({QUERY_WORDS_EXPR}, {list(QUESTION_WORDS)})::INT"

_PAGE_SHARES_CTE = f"""{SEARCHES_CTE},
shares AS (
    SELECT client_id, query, page, sum(impressions) AS seen,
           sum(sum(impressions)) OVER (PARTITION BY client_id, query) AS query_total
    FROM searches WHERE query IS NOT NULL AND page IS NOT NULL GROUP BY 1, 2, 3),
ties AS (FROM shares WHERE seen > 0 AND seen * 5 >= query_total)"""

SEARCH_PERFORMANCE = f"WITH {SEARCHES_CTE} SELECT client_id, ts::DATE AS date, page, {SEARCH_METRIC_AGGS} FROM searches GROUP BY ALL"

SEARCH_INCREMENTAL_REPORT = f"""WITH {SEARCHES_CTE}, {SEARCH_ENTRIES_CTE}
SELECT client_id, 'auto' AS input_type, {RUN_DATE_EXPR} AS time_stamp, ts::DATE AS date, page AS pagepath, {SEARCH_METRIC_AGGS}
FROM searches JOIN search_entries USING (client_id)
WHERE page IS NOT NULL AND ts::DATE > mark AND ts::DATE < {RUN_DATE_EXPR} GROUP BY ALL"""

SEARCH_DEVICE_REPORT = f"""WITH {SEARCHES_CTE}
SELECT client_id, ts::DATE AS date, query, {SEARCH_METRIC_AGGS}
FROM searches WHERE device = 'mobile' AND date_diff('month', ts, {RUN_DATE_EXPR}) = 1 GROUP BY ALL"""

SEARCH_RESULT_PAGES = f"""WITH {SEARCHES_CTE},
report AS (SELECT client_id, ts::DATE AS date, query, page, {SEARCH_METRIC_AGGS} FROM searches GROUP BY ALL)
SELECT client_id,
       row_number() OVER (PARTITION BY client_id ORDER BY date, query NULLS FIRST, page NULLS FIRST) - 1 AS row_index,
       row_index // 5000 * 5000 AS start_row, count(*) OVER (PARTITION BY client_id) AS total_rows,
       date, query, page, clicks, impressions
FROM report"""

SEARCH_DIMENSION_CUBE = f"""WITH {SEARCHES_CTE}
SELECT client_id, date_trunc('week', ts)::DATE AS week_start,
       ['device_page', 'device', 'page', 'total'][grouping(device, page) + 1] AS breakdown,
       device, page, {SEARCH_METRIC_AGGS}, count(DISTINCT query) AS query_count
FROM searches GROUP BY client_id, week_start, CUBE (device, page)"""

SEARCH_MONTH_CHANGE = f"""WITH {SEARCHES_CTE},
months AS (
    SELECT client_id, page, date_diff('month', ts, {RUN_DATE_EXPR}) AS age, {SEARCH_METRIC_AGGS}
    FROM searches WHERE page IS NOT NULL GROUP BY ALL)
SELECT client_id, page, coalesce(c.clicks, 0) AS clicks, coalesce(p.clicks, 0) AS previous_clicks,
       coalesce(c.impressions, 0) AS impressions, coalesce(p.impressions, 0) AS previous_impressions,
       c.position, p.position AS previous_position, coalesce(c.clicks, 0) - coalesce(p.clicks, 0) AS click_change,
       CASE WHEN p.age IS NULL THEN 'new' WHEN c.age IS NULL THEN 'lost'
            WHEN click_change > 0 THEN 'up' WHEN click_change < 0 THEN 'down' ELSE 'same' END AS status
FROM (FROM months WHERE age = 1) c FULL JOIN (FROM months WHERE age = 2) p USING (client_id, page)"""

COMPETING_PAGES = f"""WITH {_PAGE_SHARES_CTE}
SELECT client_id, query, count(*)::INT AS page_count, max(query_total)::BIGINT AS impressions,
       list(page ORDER BY seen DESC, page)[1] AS top_page, list(page ORDER BY seen DESC, page)[2] AS second_page,
       max(seen) / max(query_total) AS top_share
FROM ties GROUP BY 1, 2 HAVING count(*) > 1"""

PAGE_INTENT_MIX = f"""WITH {SEARCHES_CTE},
sums AS (
    SELECT client_id, page, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
           sum(clicks * {IS_LOCAL_EXPR})::BIGINT AS local_clicks,
           sum(impressions * {IS_LOCAL_EXPR})::BIGINT AS local_impressions,
           sum(clicks * {IS_QUESTION_EXPR})::BIGINT AS question_clicks,
           sum(impressions * {IS_QUESTION_EXPR})::BIGINT AS question_impressions
    FROM searches WHERE page IS NOT NULL AND query IS NOT NULL GROUP BY ALL)
SELECT *, local_impressions / nullif(impressions, 0) AS local_share,
       question_impressions / nullif(impressions, 0) AS question_share
FROM sums"""

FREQUENT_QUERY_WORDS = f"""WITH {SEARCHES_CTE},
counts AS (
    SELECT word, count(*) AS estimate FROM (SELECT unnest(list_distinct({QUERY_WORDS_EXPR})) AS word FROM searches)
    WHERE word <> '' GROUP BY word)
SELECT *, CASE WHEN word IN {LOCAL_WORDS} THEN 'local' WHEN word IN {QUESTION_WORDS} THEN 'question'
               ELSE 'none' END AS word_list
FROM counts QUALIFY estimate * 500 >= sum(estimate) OVER ()"""

QUERY_TOPIC_CLUSTERS = f"""WITH RECURSIVE {_PAGE_SHARES_CTE},
links AS (SELECT DISTINCT client_id, a.page, b.page AS other FROM ties a JOIN ties b USING (client_id, query)),
reach(client_id, page, other) AS (
    FROM links
    UNION
    SELECT r.client_id, r.page, l.other FROM reach r JOIN links l ON l.client_id = r.client_id AND l.page = r.other),
roots AS (SELECT client_id, query, min(other) AS root FROM ties JOIN reach USING (client_id, page) GROUP BY ALL)
SELECT client_id, query, first(query) OVER (same_topic ORDER BY query_total DESC, query) AS topic,
       count(*) OVER same_topic AS topic_size
FROM (SELECT DISTINCT client_id, query, query_total FROM shares) LEFT JOIN roots USING (client_id, query)
WINDOW same_topic AS (PARTITION BY client_id, root, CASE WHEN root IS NULL THEN query END)"""
