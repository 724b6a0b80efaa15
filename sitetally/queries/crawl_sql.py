"""DuckDB reference SQL for the `crawl` queries."""

from sitetally.operators.crawl import ERROR_CATEGORIES
from sitetally.queries.shared_sql import (
    HITS_CTE,
    LIST_RESPONSES_CTE,
    ORDER_BY_LATEST_RESPONSE,
    SEARCHES_CTE,
    RUN_DATE_EXPR,
)

CRAWL_ERRORS_CTE = f"""{LIST_RESPONSES_CTE},
aged AS (
    SELECT client_id, category, body, row_number() OVER (PARTITION BY client_id, category {ORDER_BY_LATEST_RESPONSE}) AS age
    FROM listings WHERE resource = 'crawl_errors' AND platform = 'web' AND category IN {ERROR_CATEGORIES}),
samples AS (
    SELECT age, client_id, category AS error_category, item ->> 'first_detected' AS first_detected,
           item ->> 'last_crawled' AS last_crawled, string_split(item ->> 'pageUrl', '/')[1] AS page_type,
           item ->> 'pageUrl' AS page_url
    FROM (SELECT *, unnest(json_extract(body, '$.urlCrawlErrorSample[*]')) AS item FROM aged)),
errors AS (SELECT * EXCLUDE (age) FROM samples WHERE age = 1)"""


def _url_path_sql(url_expr: str) -> str:
    return f"'/' || regexp_extract({url_expr}, '^(?:https?://[^/?#]*)?/?([^?#]*)', 1)"


CRAWL_ERROR_REPORT = f"WITH {CRAWL_ERRORS_CTE} SELECT * FROM errors"

CRAWL_ERROR_SUMMARY = f"""WITH {CRAWL_ERRORS_CTE}
SELECT client_id, error_category, page_type, count(*) AS sample_count, count(DISTINCT page_url) AS url_count,
       min(detected) AS oldest_detected, avg({RUN_DATE_EXPR} - detected) AS avg_age_days
FROM (SELECT *, timezone('UTC', TRY_CAST(first_detected AS TIMESTAMPTZ))::DATE AS detected FROM errors) GROUP BY ALL"""

CRAWL_ERROR_CHANGES = f"""WITH {CRAWL_ERRORS_CTE},
listed AS (SELECT DISTINCT age, client_id, error_category, page_url FROM samples WHERE page_url IS NOT NULL)
SELECT client_id, error_category, page_url,
       CASE WHEN p.age IS NULL THEN 'new' WHEN c.age IS NULL THEN 'fixed' ELSE 'open' END AS status
FROM (FROM listed WHERE age = 1) c
FULL JOIN (FROM listed WHERE age = 2) p USING (client_id, error_category, page_url)"""

CRAWL_ERROR_IMPACT = f"""WITH {CRAWL_ERRORS_CTE}, {SEARCHES_CTE}, {HITS_CTE},
broken AS (
    SELECT client_id, {_url_path_sql("page_url")} AS path,
           string_agg(DISTINCT error_category, ',' ORDER BY error_category) AS categories
    FROM errors WHERE page_url IS NOT NULL GROUP BY ALL),
searched AS (
    SELECT client_id, {_url_path_sql("page")} AS path, sum(clicks) AS clicked, sum(impressions) AS seen
    FROM searches GROUP BY ALL),
viewed AS (
    SELECT client_id, {_url_path_sql("page")} AS path, count(*) AS views FROM hits WHERE hit_type = 'pageview' GROUP BY ALL)
SELECT client_id, path, categories, coalesce(clicked, 0)::BIGINT AS clicks, coalesce(seen, 0)::BIGINT AS impressions,
       coalesce(views, 0) AS pageviews
FROM broken LEFT JOIN searched USING (client_id, path) LEFT JOIN viewed USING (client_id, path)"""
