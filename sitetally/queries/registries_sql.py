"""DuckDB SQL equivalents of the queries in `registries`."""

from sitetally.queries.shared_sql import (
    LIST_RESPONSES_CTE,
    WATERMARK_EXPR,
    ORDER_BY_LATEST_RESPONSE,
    RUN_DATE_EXPR,
    is_json_object_sql,
)

SEARCH_ENTRIES_CTE = f"search_entries AS (SELECT *, 'search_pages' AS sql_table_name, {WATERMARK_EXPR} AS mark FROM search_registry)"

RUNNABLE_ENTRIES_CTE = f"""runnable AS (
    SELECT DISTINCT *, {WATERMARK_EXPR} AS mark FROM traffic_registry
    WHERE account_profile IS NOT NULL AND sql_table_name IS NOT NULL)"""

DEFINITIONS_CTE = """definitions AS (
    SELECT sql_table_name, nullif(filters, '0') AS filters, nullif(segments, '0') AS segments,
           [trim(name) FOR name IN string_split(dimensions, ',')] AS dimensions,
           [trim(name) FOR name IN string_split(metrics, ',')] AS metrics
    FROM (SELECT DISTINCT * FROM traffic_catalog) QUALIFY count(*) OVER (PARTITION BY sql_table_name) = 1)"""

PENDING_DAYS_CTE = f"""{SEARCH_ENTRIES_CTE}, {RUNNABLE_ENTRIES_CTE},
pending AS (
    SELECT *, unnest(generate_series(mark + 1, {RUN_DATE_EXPR} - 1, INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT 'search' AS feed, client_id, sql_table_name, mark FROM search_entries
          UNION ALL SELECT 'traffic', client_id, sql_table_name, mark FROM runnable))"""

TRAFFIC_SETUP_CTE = rf"""{PENDING_DAYS_CTE}, {DEFINITIONS_CTE}, {LIST_RESPONSES_CTE},
profile_items AS (
    SELECT account_id, property_id, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT *, json_extract(body, '$.items[*]') AS items FROM listings WHERE resource = 'profiles'
          QUALIFY row_number() OVER (PARTITION BY account_id, property_id {ORDER_BY_LATEST_RESPONSE}) = 1)),
profiles AS (
    SELECT account_id, property_id, item ->> 'id' AS view_id, item ->> 'name' AS profile_name, true AS has_profile
    FROM profile_items QUALIFY row_number() OVER (PARTITION BY account_id, property_id, view_id ORDER BY place) = 1),
keyed AS (
    SELECT *, string_split(regexp_replace(account_profile, '^\s+|\s+$', '', 'g'), '=') AS parts,
           parts[1] AS property_id, parts[2] AS view_id, string_split(parts[1], '-')[2] AS account_id,
           regexp_replace(url, '/$', '') AS site_url,
           lower(CASE WHEN suffix(key_name, '.p12') THEN key_name ELSE key_name || '.p12' END) AS key_file
    FROM runnable),
setup AS (
    SELECT *, CASE WHEN metrics IS NULL THEN 'unknown_table'
                   WHEN has_profile IS NULL THEN 'no_profile' ELSE 'ready' END AS status
    FROM keyed LEFT JOIN profiles USING (account_id, property_id, view_id)
    LEFT JOIN definitions USING (sql_table_name))"""

RANK_ENTRIES_CTE = f"""specs AS MATERIALIZED (
    SELECT DISTINCT client_id, account_id, sql_table_name, {WATERMARK_EXPR} AS mark,
           CASE WHEN extraction_frequency = 'weekly' THEN 'weekly' ELSE 'monthly' END AS grain,
           CASE WHEN {is_json_object_sql("spec_json")} THEN spec_json END AS spec
    FROM rank_registry),
bounded AS (
    SELECT *, spec ->> 'dataset' AS dataset,
           json_extract_string(spec, '$.dimension[*]') AS dimensions,
           json_extract_string(spec, '$.measures[*]') AS measures,
           if(grain = 'weekly', 'week', 'month') AS unit,
           if(grain = 'weekly', strftime(mark, '%G%V'), strftime(mark, '%Y%m'))::INT AS start_period,
           if(grain = 'weekly', strftime({RUN_DATE_EXPR} - 7, '%G%V'),
              strftime({RUN_DATE_EXPR} - INTERVAL 1 MONTH, '%Y%m'))::INT AS end_period
    FROM specs),
rank_entries AS (
    SELECT *, CASE WHEN NOT regexp_full_match(sql_table_name, '[A-Za-z0-9_]+') THEN 'bad_table'
                   WHEN spec IS NULL THEN 'bad_spec'
                   WHEN (spec ->> '$.dimensionOptions.time') IS DISTINCT FROM grain THEN 'grain_mismatch'
                   WHEN start_period IS NULL THEN 'bad_mark'
                   WHEN start_period >= end_period THEN 'current' ELSE 'due' END AS status
    FROM bounded)"""

REGISTRY_SCAN = f"""
SELECT feed, client_id, account_id, sql_table_name, last_pull_date, {WATERMARK_EXPR} AS mark,
       ({RUN_DATE_EXPR} - mark)::INT AS mark_age_days, count(*) AS copies
FROM (SELECT 'search' AS feed, 'search_pages' AS sql_table_name, * FROM search_registry
      UNION ALL BY NAME SELECT 'traffic' AS feed, * FROM traffic_registry
      UNION ALL BY NAME SELECT 'rank' AS feed, * FROM rank_registry)
GROUP BY feed, client_id, account_id, sql_table_name, last_pull_date"""

REPORT_CATALOG_SCAN = f"""WITH {RUNNABLE_ENTRIES_CTE}, {DEFINITIONS_CTE}, {RANK_ENTRIES_CTE}
SELECT 'traffic' AS feed, sql_table_name, NULL::VARCHAR AS dataset, 'daily' AS grain, dimensions, metrics AS measures,
       filters, segments, count(client_id) AS entry_count
FROM definitions LEFT JOIN runnable USING (sql_table_name) GROUP BY ALL
UNION ALL
SELECT 'rank', sql_table_name, dataset, spec ->> '$.dimensionOptions.time', list_sort(list_distinct(dimensions)),
       list_sort(list_distinct(measures)), spec ->> 'filter', NULL, count(*)
FROM rank_entries WHERE spec IS NOT NULL GROUP BY ALL"""

PENDING_DAY_PLAN = f"""WITH {PENDING_DAYS_CTE}
SELECT feed, client_id, sql_table_name, date, mark,
       (count(*) OVER (PARTITION BY feed, client_id, sql_table_name))::INT AS days_behind
FROM pending"""

PENDING_PERIOD_BOUNDS = f"""WITH {RANK_ENTRIES_CTE}
SELECT client_id, account_id, sql_table_name, grain, start_period, end_period, status,
       CASE WHEN status = 'due' THEN (date_trunc(unit, mark) + ('1 ' || unit)::INTERVAL)::DATE END AS first_day
FROM rank_entries"""

PENDING_REQUESTS = f"""WITH {TRAFFIC_SETUP_CTE}, {RANK_ENTRIES_CTE}
SELECT feed, client_id, NULL::VARCHAR AS account_id, sql_table_name, date AS report_date, 5000 AS page_size,
       json_object('siteUrl', site_url, 'startDate', date, 'endDate', date, 'dimensions', ['page'])::VARCHAR
           AS parameters
FROM pending JOIN search_registry USING (client_id) WHERE feed = 'search'
UNION ALL
SELECT feed, client_id, account_id, sql_table_name, date, 10000,
       regexp_replace(json_object('ids', 'ga:' || view_id, 'start_date', date, 'end_date', date,
                                  'metrics', array_to_string(metrics, ','),
                                  'dimensions', array_to_string(dimensions, ','),
                                  'filters', filters, 'segment', segments), ',"[a-z]+":null', '', 'g')
FROM pending JOIN setup USING (client_id, sql_table_name) WHERE feed = 'traffic' AND status = 'ready'
UNION ALL
SELECT 'rank', client_id, account_id, sql_table_name, NULL, 1000,
       json_object('dataset', dataset, 'dimension', list_sort(list_distinct(dimensions)),
                   'measures', list_sort(list_distinct(measures)), 'dimensionOptions', json_object('time', grain),
                   'filter', json_extract(spec, '$.filter[*]')
                             || [json_array('time', 'gt', start_period::VARCHAR),
                                 json_array('time', 'le', end_period::VARCHAR)])::VARCHAR
FROM rank_entries WHERE status = 'due'"""

LIST_REQUEST_PLAN = f"""WITH {TRAFFIC_SETUP_CTE}
SELECT DISTINCT resource, client_id, account_id, property_id, category, platform, site_url FROM (
    SELECT 'crawl_errors' AS resource, client_id, site_url, 'web' AS platform,
           unnest(['authPermissions', 'notFollowed', 'notFound', 'other', 'serverError', 'soft404']) AS category
    FROM search_registry
    UNION ALL BY NAME
    SELECT 'profiles' AS resource, client_id, account_id, property_id FROM keyed WHERE account_id IS NOT NULL
    UNION ALL BY NAME SELECT unnest(['segments', 'traffic_accounts']) AS resource, client_id FROM runnable
    UNION ALL BY NAME SELECT 'rank_accounts' AS resource, client_id FROM rank_registry
    UNION ALL BY NAME SELECT 'search_engines' AS resource, client_id, account_id FROM rank_registry)"""

TRAFFIC_CLIENT_SETUP = f"""WITH {TRAFFIC_SETUP_CTE}
SELECT client_id, sql_table_name, site_url, key_file, account_id, property_id, view_id, profile_name, status
FROM setup"""

RANK_SPEC_COLUMNS = f"""WITH {RANK_ENTRIES_CTE},
entries AS (SELECT *, count(*) OVER (PARTITION BY sql_table_name) AS sharing FROM rank_entries WHERE spec IS NOT NULL),
laid_out AS (
    SELECT *, [{{'role': 'lineage', 'field': f}} FOR f IN ['clientID', 'input_type', 'timeStamp', 'account_id']]
           || [{{'role': 'dimension', 'field': f}} FOR f IN list_sort(list_distinct(dimensions))]
           || [{{'role': 'measure', 'field': f}} FOR f IN list_sort(list_distinct(measures))] AS layout
    FROM entries),
named AS (
    SELECT *, CASE field WHEN 'domain:raw_name' THEN 'domain_raw_name'
                         WHEN 'search_engine:id[0]' THEN 'search_engine_device_id'
                         WHEN 'search_engine[0]' THEN 'search_engine_device' ELSE field END AS column_name
    FROM (SELECT *, unnest(layout, recursive := true), generate_subscripts(layout, 1) AS ordinal FROM laid_out))
SELECT client_id, account_id, sql_table_name, ordinal::INT AS ordinal, role,
       CASE WHEN role <> 'lineage' THEN field END AS spec_field, column_name,
       count(DISTINCT (client_id, account_id)) OVER (PARTITION BY sql_table_name, column_name) = sharing AS in_all_specs
FROM named"""
