"""Builders for small test input tables. All names, addresses and figures here and in the tests are synthetic."""

import itertools
import json
import os
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitetally.sources.inputs import Inputs
from sitetally.sources.schemas import INPUT_SCHEMAS
from sitetally.sources.tables import AppendOnlyTable

RUN_DATE = date(2021, 2, 3)

_ids = itertools.count(1)


def day(text):
    return date.fromisoformat(text)


def at(value):
    return (
        datetime.fromisoformat(value).replace(tzinfo=UTC)
        if isinstance(value, str)
        else value
    )


def _to_arrow_table(table, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table]))
    )


def make_input_df(spark, table, rows):
    """Create a DataFrame with an input table's schema from dicts. Missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def write_inputs(spark, folder, **tables):
    """Write all input tables to `folder`. Tables that are not provided are empty."""
    os.makedirs(folder, exist_ok=True)
    for table in INPUT_SCHEMAS:
        pq.write_table(
            _to_arrow_table(table, tables.get(table, [])),
            os.path.join(folder, f"{table}.parquet"),
        )
    return Inputs(spark, str(folder))


def write_input_file(folder, table, rows, **options):
    """Add a Parquet file to a table's directory and return its path."""
    path = os.path.join(folder, f"{table}.parquet", f"{next(_ids)}.parquet")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path, **options)
    return path


def deliver_inputs(spark, folder, **tables):
    """Add a Parquet file to every input table's directory. Tables that are not provided get a file with no rows."""
    for table in INPUT_SCHEMAS:
        write_input_file(folder, table, tables.get(table, []))
    return Inputs(spark, str(folder))


def corrupt_row_group(path, row_group=0):
    """Corrupt a row group so that any job reading it fails, preserving the file's size, timestamps and footer."""
    file_stat = os.stat(path)
    group_metadata = pq.read_metadata(path).row_group(row_group)
    with open(path, "r+b") as file:
        for column in map(group_metadata.column, range(group_metadata.num_columns)):
            file.seek(column.dictionary_page_offset or column.data_page_offset)
            file.write(b"\xff" * column.total_compressed_size)
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def fail_before_watermark_commit(monkeypatch):
    """Make a job fail at its final step, when it commits its watermark."""
    original_append = AppendOnlyTable.append
    monkeypatch.setattr(
        AppendOnlyTable,
        "append",
        lambda table, rows: (
            1 / 0 if "/marks/" in table.path else original_append(table, rows)
        ),
    )


def read_rows(data_dir, table):
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def _make_log_row(id_column, ts, defaults, columns):
    row = {
        id_column: next(_ids),
        "client_id": 1,
        "ts": at(ts),
        "received_at": at(ts) + timedelta(minutes=1),
    }
    row |= defaults | columns
    return row | {"received_at": at(row["received_at"])}


def hit(ts, **columns):
    return _make_log_row(
        "hit_id",
        ts,
        {"session_id": 1, "visitor_id": 1, "page": "/", "hit_type": "pageview"},
        columns,
    )


def search(ts, **columns):
    defaults = {
        "query": "boots",
        "page": "/",
        "device": "mobile",
        "clicks": 1,
        "impressions": 10,
        "position": 2.0,
    }
    return _make_log_row("log_id", ts, defaults, columns)


def check(ts, **columns):
    defaults = {
        "domain": "acme.example",
        "keyword": "boots",
        "device_code": 1,
        "engine_code": 34,
    }
    return _make_log_row("observation_id", ts, defaults, columns)


def _make_response_row(body, defaults, columns):
    body_text = json.dumps(body) if isinstance(body, dict) else body
    row = {
        "response_id": next(_ids),
        "client_id": 1,
        "fetched_at": "2021-02-03",
        "http_status": 200,
        "body": body_text,
    }
    row |= defaults | columns
    return row | {"fetched_at": at(row["fetched_at"])}


def make_response(pull_id, start_row, body, **columns):
    request = {"feed": "search", "sql_table_name": "search_pages", "page_size": 5000}
    return _make_response_row(
        body, request | {"pull_id": pull_id, "start_row": start_row}, columns
    )


def listing(resource, body, **columns):
    return _make_response_row(body, {"resource": resource}, columns)


def make_search_page(*pages, clicks=1.0):
    return {
        "rows": [
            {"keys": [page], "clicks": clicks, "impressions": 10.0} for page in pages
        ]
    }


def make_search_pull(pull_id, report_date, *pages, clicks=1.0, **columns):
    """Build the responses for a complete search pull with one row per page."""
    request = {"report_date": day(report_date), **columns}
    data_responses = (
        [make_response(pull_id, 0, make_search_page(*pages, clicks=clicks), **request)]
        if pages
        else []
    )
    return [*data_responses, make_response(pull_id, len(pages), {}, **request)]


def make_rank_pull(pull_id, keyword, total=1, time=202104, **columns):
    """Build a single-response rank pull, which is complete unless `total` requires more pages."""
    body = {"total": total, "values": [{"time": time, "keyword": keyword}]}
    return make_response(
        pull_id,
        0,
        body,
        **{"feed": "rank", "account_id": "a", "sql_table_name": "ranks"} | columns,
    )


def make_search_client(client_id, watermark, **columns):
    return {
        "client_id": client_id,
        "site_url": "https://www.acme.example/",
        "last_pull_date": watermark,
        **columns,
    }


def make_rank_entry(watermark, grain="weekly", spec=None, **columns):
    default_spec = {
        "dataset": "keyword",
        "dimension": ["time", "keyword"],
        "measures": ["rank"],
    }
    spec_json = json.dumps(
        default_spec | {"dimensionOptions": {"time": grain}} | (spec or {})
    )
    entry = {
        "client_id": 1,
        "account_id": "a",
        "sql_table_name": "ranks",
        "spec_json": spec_json,
    }
    return (
        entry | {"last_pull_date": watermark, "extraction_frequency": grain} | columns
    )


def card(name, *icons):
    name_html = (
        "" if name is None else f'<a class="rs_hotel_name rs_a_style">{name}</a>'
    )
    icons_html = "".join(
        f'<i class="rs_icon rs_diamond_{colour} rs_diamond_{colour}--{level}"></i>'
        for colour, level in icons
    )
    return f'<div class="rs_media_content"><div>{name_html}</div>{icons_html}</div>'


def fetch(name, html, fetched_at="2021-01-01", city_id="7"):
    url = f"https://stays.example/results/?rooms=1&adults=2&hotel_name={name.replace(' ', '%20')}&city_id={city_id}"
    return {
        "fetch_id": next(_ids),
        "url": url,
        "fetched_at": at(fetched_at),
        "html": html,
    }


def location(location_id, hotel_name, city_id="7", **columns):
    return {
        "location_id": location_id,
        "hotel_name": hotel_name,
        "city_id": city_id,
        **columns,
    }
