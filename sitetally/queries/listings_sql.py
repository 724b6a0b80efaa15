"""DuckDB reference SQL for the `listings` queries, except those that parse HTML or score name similarity."""

from sitetally.queries.shared_sql import RUN_DATE_EXPR

_NAME_TOKENS_EXPR = (
    r"regexp_extract_all(replace(hotel_name, '&', '&amp;'), '[^\s\v\x{85}\p{Z}]+')"
)

LOCATION_LOOKUP_URLS = rf"""WITH cleaned AS (
    SELECT location_id, hotel_name, city_id,
           array_to_string(list_filter(tokens, lambda token, place:
               token NOT IN ('/', '\', '-', '!', 'hotel', 'Hotel') OR list_position(tokens, token) < place), ' ')
           AS clean_name
    FROM (SELECT *, {_NAME_TOKENS_EXPR} AS tokens FROM hotel_locations))
SELECT *, 'https://stays.example/results/?rooms=1&adults=2&hotel_name=' || replace(clean_name, ' ', '%20')
          || '&city_id=' || city_id AS url
FROM cleaned"""

LISTING_FETCH_PLAN = f"""
SELECT url, count(DISTINCT location_id) AS location_count,
       timezone('UTC', max(fetched_at) FILTER (html IS NOT NULL))::DATE AS last_page_date,
       CASE WHEN count(fetch_id) = 0 THEN 'never_fetched' WHEN last_page_date IS NULL THEN 'failed'
            WHEN last_page_date < {RUN_DATE_EXPR} - 30 THEN 'stale' ELSE 'fresh' END AS status
FROM ({LOCATION_LOOKUP_URLS}) LEFT JOIN listing_pages USING (url)
WHERE url IS NOT NULL GROUP BY url"""
