"""Explicit schemas for all input tables. Schemas are never inferred, and unlisted columns are never read."""

INPUT_SCHEMAS = {
    "search_registry": """
        client_id bigint, name string, site_url string, last_pull_date string, additional_branded_keyword string""",
    "traffic_registry": """
        client_id bigint, name string, key_name string, service_account string, url string, account_profile string,
        last_pull_date string, stop_pull_date string, sql_table_name string, recurrence string""",
    "rank_registry": """
        client_id bigint, account_id string, last_pull_date string, sql_table_name string, json_file_name string,
        extraction_frequency string, spec_json string""",
    "traffic_catalog": """
        sql_table_name string, metrics string, dimensions string, filters string, segments string""",
    "report_responses": """
        response_id bigint, pull_id bigint, feed string, client_id bigint, account_id string, sql_table_name string,
        report_date date, start_row bigint, page_size int, fetched_at timestamp, http_status int, body string,
        device string, grain string, start_period int, end_period int""",
    "list_responses": """
        response_id bigint, resource string, client_id bigint, account_id string, property_id string,
        category string, platform string, fetched_at timestamp, http_status int, body string""",
    "web_hits": """
        hit_id bigint, client_id bigint, session_id bigint, visitor_id bigint, ts timestamp, received_at timestamp,
        page string, device string, source string, medium string, hit_type string, revenue decimal(18,2)""",
    "search_log": """
        log_id bigint, client_id bigint, ts timestamp, received_at timestamp, query string, page string,
        device string, clicks bigint, impressions bigint, position double""",
    "rank_observations": """
        observation_id bigint, client_id bigint, domain string, domain_raw_name string, keyword string,
        device_code int, device string, engine_code int, search_engine string, ts timestamp, received_at timestamp,
        rank int, blended_rank int, search_volume bigint, features_shown array<string>, features_held array<string>""",
    "keyword_groups": """
        client_id bigint, keyword string, keywordgroup string""",
    "hotel_locations": """
        location_id bigint, hotel_name string, city string, state string, country string, primary_category string,
        city_id string, reviewed_match boolean""",
    "listing_pages": """
        fetch_id bigint, url string, fetched_at timestamp, html string""",
}
