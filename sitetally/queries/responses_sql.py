"""DuckDB SQL equivalents of the queries in `responses`."""

from sitetally.operators.rank_specs import DATASETS, TIME_COLUMN, get_standard_columns
from sitetally.queries.registries_sql import DEFINITIONS_CTE, RANK_ENTRIES_CTE
from sitetally.queries.shared_sql import (
    LIST_RESPONSES_CTE,
    ORDER_BY_LATEST_RESPONSE,
    RUN_DATE_EXPR,
    is_json_object_sql,
)

SEARCH_FIELD_EXPRS = """element ->> '$.keys[0]' AS pagepath,
    TRY_CAST(element ->> 'clicks' AS BIGINT) AS clicks, TRY_CAST(element ->> 'impressions' AS BIGINT) AS impressions,
    TRY_CAST(element ->> 'ctr' AS DOUBLE) AS ctr, TRY_CAST(element ->> 'position' AS DOUBLE) AS position"""

TRAFFIC_FIELD_EXPRS = """[json_extract_string(element, i) FOR i IN range(len(dimensions))] AS dimension_values,
    [TRY_CAST(json_extract_string(element, len(dimensions) + i) AS DOUBLE)
     FOR i IN range(len(metrics))] AS metric_values"""

PERIODS_CTE = """periods AS (
    SELECT 'weekly' AS grain, strftime(day, '%G%V') AS period, day::DATE AS time
    FROM range(DATE '1900-01-01', DATE '2200-01-01', INTERVAL 7 DAY) AS mondays(day)
    UNION ALL
    SELECT 'monthly', strftime(day, '%Y%m'), day::DATE
    FROM range(DATE '1900-01-01', DATE '2200-01-01', INTERVAL 1 MONTH) AS months(day))"""


def rank_fields_sql(*datasets: str) -> str:
    """Build the SELECT list that extracts the datasets' standard columns from the JSON `element` column."""
    return ",\n".join(
        (
            TIME_COLUMN
            if field == TIME_COLUMN
            else f"CASE WHEN '{field}' IN listed THEN TRY_CAST(element ->> '$.\"{field}\"' AS {data_type}) END AS {alias}"
        )
        for field, (alias, data_type) in get_standard_columns(*datasets).items()
    )


ATTEMPTS_CTE = f"""tries AS MATERIALIZED (
    SELECT DISTINCT *, CASE WHEN http_status = 200 AND {is_json_object_sql("body")} THEN body END AS answer
    FROM report_responses),
measured AS (
    SELECT *, if(feed = 'rank', json_extract(answer, '$.values[*]'), json_extract(answer, '$.rows[*]')) AS elements,
           coalesce(len(elements), 0) AS row_count,
           TRY_CAST(if(feed = 'rank', answer ->> 'total', answer ->> 'totalResults') AS BIGINT) AS total
    FROM tries),
requests AS (
    SELECT pull_id, feed, client_id, account_id, sql_table_name, report_date, page_size
    FROM tries QUALIFY row_number() OVER (PARTITION BY pull_id ORDER BY response_id) = 1)"""

# Requires WITH RECURSIVE.
PULLS_CTE = f"""{ATTEMPTS_CTE},
pull_pages AS (
    SELECT pull_id, start_row, response_id, elements, row_count, total FROM measured WHERE answer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pull_id, start_row {ORDER_BY_LATEST_RESPONSE}) = 1),
walk(pull_id, start_row) AS (
    SELECT pull_id, 0::BIGINT FROM requests WHERE feed = 'search'
    UNION ALL
    SELECT pull_id, start_row + row_count FROM walk JOIN pull_pages USING (pull_id, start_row) WHERE row_count > 0),
walked AS (
    SELECT pull_id, count(row_count) = count(*) AS complete, count(*) FILTER (row_count > 0) AS page_count,
           max(start_row) AS end_row
    FROM walk LEFT JOIN pull_pages USING (pull_id, start_row) GROUP BY pull_id),
announced AS (
    SELECT requests.*, total FROM requests LEFT JOIN (FROM pull_pages WHERE start_row = 0) USING (pull_id)
    WHERE feed IN ('rank', 'traffic')),
expected AS (SELECT pull_id, unnest(range(0, total, page_size)) AS start_row FROM announced),
counted AS (
    SELECT pull_id, a.total, CASE WHEN a.total IS NOT NULL THEN count(start_row) END AS expected_pages,
           count(row_count) AS found_pages, coalesce(sum(row_count), 0)::BIGINT AS rows_received,
           a.total IS NOT NULL AND count(start_row) = count(row_count) AS complete
    FROM announced a LEFT JOIN expected USING (pull_id) LEFT JOIN pull_pages USING (pull_id, start_row)
    GROUP BY pull_id, a.total),
pulls AS (
    FROM requests JOIN (SELECT pull_id, complete FROM walked UNION ALL SELECT pull_id, complete FROM counted)
    USING (pull_id)),
used_pages AS (FROM (FROM walk UNION ALL FROM expected) JOIN pull_pages USING (pull_id, start_row))"""

PULL_LEDGER = f"""WITH RECURSIVE {PULLS_CTE},
tried AS (SELECT pull_id, count(*) AS tries, count(*) - count(answer) AS failed_tries FROM tries GROUP BY pull_id),
paged AS (
    SELECT pull_id, list(response_id ORDER BY start_row) AS page_ids, sum(row_count)::BIGINT AS rows_received
    FROM used_pages JOIN requests USING (pull_id) WHERE feed != 'search' OR row_count > 0 GROUP BY pull_id)
SELECT pull_id, feed, client_id, account_id, sql_table_name, report_date, tries, failed_tries, complete,
       coalesce(page_ids, []) AS page_ids, coalesce(rows_received, 0) AS rows_received,
       complete AND pull_id = max(pull_id) FILTER (complete) OVER same_request AS is_current
FROM pulls JOIN tried USING (pull_id) LEFT JOIN paged USING (pull_id)
WINDOW same_request AS (
    PARTITION BY feed, client_id, sql_table_name, if(feed = 'rank', account_id, report_date::VARCHAR))"""

_SUCCESSFUL_ATTEMPTS_CTE = f"""{ATTEMPTS_CTE},
turns AS (
    SELECT *, row_number() OVER (PARTITION BY pull_id, start_row ORDER BY fetched_at, response_id) AS turn
    FROM measured),
successes AS (
    SELECT pull_id, start_row, turn, row_count, total FROM turns WHERE answer IS NOT NULL AND turn <= 15
    QUALIFY row_number() OVER (PARTITION BY pull_id, start_row ORDER BY turn) = 1)"""

_REQUESTED_PAGES_SQL = """
SELECT pull_id, start_row, coalesce(turn, 15)::INT AS tries, if(turn IS NULL, 'failed', 'ok') AS status,
       coalesce(s.row_count, 0) AS row_count,
       (sum(coalesce(s.row_count, 0)) OVER (PARTITION BY pull_id ORDER BY start_row))::BIGINT AS rows_so_far
FROM asked LEFT JOIN successes s USING (pull_id, start_row)"""

PAGED_FEED_FETCH = f"""WITH RECURSIVE {_SUCCESSFUL_ATTEMPTS_CTE},
asked(pull_id, start_row, first_total) AS (
    SELECT pull_id, 0::BIGINT, NULL::BIGINT FROM requests
    UNION ALL
    SELECT pull_id, start_row + if(feed = 'search', row_count, page_size), coalesce(first_total, total, 0)
    FROM asked JOIN successes USING (pull_id, start_row) JOIN requests USING (pull_id)
    WHERE if(feed = 'search', row_count > 0, start_row + page_size < coalesce(first_total, total, 0)))
{_REQUESTED_PAGES_SQL}"""

FANNED_OUT_FEED_FETCH = f"""WITH {_SUCCESSFUL_ATTEMPTS_CTE},
counted AS (FROM requests WHERE feed IN ('rank', 'traffic')),
offsets AS (
    SELECT pull_id, page_size, unnest(range(page_size, total, page_size)) AS start_row,
           ceil((ceil(total / page_size) - 1) / 4) AS pages_each
    FROM counted JOIN (SELECT pull_id, total FROM successes WHERE start_row = 0) USING (pull_id)),
asked AS (
    SELECT pull_id, 0::BIGINT AS start_row FROM counted
    UNION ALL
    SELECT pull_id, start_row FROM offsets LEFT JOIN successes USING (pull_id, start_row)
    QUALIFY count(*) FILTER (turn IS NULL) OVER (
        PARTITION BY pull_id, ceil(start_row / page_size / pages_each) ORDER BY start_row
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0)
{_REQUESTED_PAGES_SQL}"""

SEARCH_PAGE_CHAIN = f"""WITH RECURSIVE {PULLS_CTE}
SELECT pull_id, client_id, report_date, complete, page_count, end_row FROM requests JOIN walked USING (pull_id)"""

COUNTED_PAGE_CHECK = f"""WITH RECURSIVE {PULLS_CTE}
SELECT * EXCLUDE (page_size) FROM requests JOIN counted USING (pull_id)"""

LOAD_COVERAGE_GAPS = f"""WITH RECURSIVE {PULLS_CTE},
daily AS (
    SELECT feed, client_id, sql_table_name, report_date AS day, bool_or(complete) AS covered, count(*) AS asked
    FROM pulls WHERE feed IN ('search', 'traffic') AND report_date < {RUN_DATE_EXPR} GROUP BY ALL),
calendar AS (
    SELECT feed, client_id, sql_table_name, unnest(generate_series(first_day, {RUN_DATE_EXPR} - 1, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT feed, client_id, sql_table_name, min(day) AS first_day FROM daily GROUP BY ALL)),
missing AS (
    SELECT *, day - (row_number() OVER (PARTITION BY feed, client_id, sql_table_name ORDER BY day))::INT AS run
    FROM calendar LEFT JOIN daily USING (feed, client_id, sql_table_name, day) WHERE covered IS NOT TRUE)
SELECT feed, client_id, sql_table_name, min(day) AS gap_start, max(day) AS gap_end, count(*) AS day_count,
       coalesce(sum(asked), 0)::BIGINT AS failed_pulls
FROM missing GROUP BY feed, client_id, sql_table_name, run"""

RESPONSE_ROWS_CTE = (
    f"{ATTEMPTS_CTE}, sent AS (SELECT *, unnest(elements) AS element FROM measured)"
)

SEARCH_RESPONSE_FLATTEN = f"""WITH {RESPONSE_ROWS_CTE}
SELECT client_id, report_date, pull_id, start_row, response_id, (place - 1)::INT AS row_index, {SEARCH_FIELD_EXPRS}
FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS place FROM measured)
WHERE feed = 'search'"""

TRAFFIC_RESPONSE_FLATTEN = f"""WITH {RESPONSE_ROWS_CTE}, {DEFINITIONS_CTE}
SELECT sql_table_name, client_id, report_date, pull_id, start_row, response_id, {TRAFFIC_FIELD_EXPRS}
FROM sent JOIN definitions USING (sql_table_name) WHERE feed = 'traffic'"""

RANK_RESPONSE_FLATTEN = f"""WITH {RESPONSE_ROWS_CTE}, {RANK_ENTRIES_CTE}, {PERIODS_CTE},
with_specs AS (
    SELECT *, dimensions || measures AS listed, element ->> 'time' AS period
    FROM sent JOIN rank_entries USING (client_id, account_id, sql_table_name) WHERE feed = 'rank' AND spec IS NOT NULL),
typed AS (
    SELECT struct_pack(client_id, account_id, sql_table_name, pull_id, start_row, response_id, grain) AS origin,
           {rank_fields_sql(*DATASETS)}
    FROM with_specs LEFT JOIN periods USING (grain, period))
SELECT origin.*, time, * EXCLUDE (origin, time) FROM typed"""

_QUARANTINE_REASON_EXPR = f"""CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
    WHEN coalesce(body, '') = '' THEN 'empty_body' WHEN NOT {is_json_object_sql("body")} THEN 'bad_json' END"""

RESPONSE_QUARANTINE = f"""WITH responses AS (
    SELECT DISTINCT 'report_responses' AS source_table, response_id, feed AS kind, client_id, http_status, body,
           fetched_at, [pull_id::VARCHAR, start_row::VARCHAR] AS request
    FROM report_responses
    UNION ALL
    SELECT 'list_responses', response_id, resource, client_id, http_status, body, fetched_at,
           [resource, client_id::VARCHAR, account_id, property_id, category, platform]
    FROM list_responses),
checked AS (SELECT *, {_QUARANTINE_REASON_EXPR} AS reason FROM responses)
SELECT source_table, response_id, kind, client_id, http_status, reason,
       bool_or(reason IS NULL) OVER (PARTITION BY request {ORDER_BY_LATEST_RESPONSE}) AS recovered
FROM checked QUALIFY reason IS NOT NULL"""

FETCH_FAILURE_RATES = f"""
SELECT feed, timezone('UTC', fetched_at)::DATE AS fetch_date, count(*) AS tries,
       count(DISTINCT (pull_id, start_row)) AS pages,
       count(*) FILTER (reason = 'no_answer') AS no_answer, count(*) FILTER (reason = 'http_error') AS http_error,
       count(*) FILTER (reason = 'empty_body') AS empty_body, count(*) FILTER (reason = 'bad_json') AS bad_json,
       count(reason) / count(*) AS failure_rate
FROM (SELECT DISTINCT *, {_QUARANTINE_REASON_EXPR} AS reason FROM report_responses) GROUP BY ALL"""

SEGMENT_CATALOG = f"""WITH {LIST_RESPONSES_CTE},
newest AS (
    SELECT client_id, body, json_extract(body, '$.items[*]') AS items FROM listings WHERE resource = 'segments'
    QUALIFY row_number() OVER (PARTITION BY client_id {ORDER_BY_LATEST_RESPONSE}) = 1)
SELECT client_id, (place - 1)::INT AS item_index, body ->> 'username' AS username, item ->> 'id' AS id,
       item ->> 'segmentId' AS segment_id, item ->> 'kind' AS kind, item ->> 'type' AS type,
       item ->> 'definition' AS definition, item ->> 'name' AS name, nullif(item ->> 'created', '') AS created,
       CASE WHEN created IS NOT NULL THEN item ->> 'updated' END AS updated
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM newest)"""

ACCOUNT_CATALOG = f"""WITH {LIST_RESPONSES_CTE},
newest AS (
    SELECT *, CASE resource WHEN 'traffic_accounts' THEN json_extract(body, '$.items[*]')
                            WHEN 'rank_accounts' THEN json_extract(body, '$.accounts[*]')
                            WHEN 'search_engines' THEN json_extract(body, '$.search_engines[*]') END AS items
    FROM listings QUALIFY row_number() OVER (PARTITION BY resource, client_id, account_id {ORDER_BY_LATEST_RESPONSE}) = 1),
listed AS (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM newest)
SELECT response_id, (place - 1)::INT AS item_index, attribute, resource, client_id, len(items)::INT AS item_count,
       item ->> ('$."' || attribute || '"') AS value
FROM (SELECT *, unnest(json_keys(item)) AS attribute FROM listed)"""
