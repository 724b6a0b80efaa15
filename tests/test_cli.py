"""End-to-end tests for the CLI commands, from arguments to output files."""

import json
import re
from pathlib import Path

import pytest

from sitetally.cli import main
from sitetally.parallel import register_pickle_by_value
from sitetally.sources.commits import read_table
from sitetally.sources.tables import Table
from sitetally.streaming.current_tables import get_ratings_table
from tests.building import (
    card,
    day,
    write_input_file,
    fetch,
    listing,
    location,
    make_rank_entry,
    search,
    make_search_client,
    make_search_pull,
)
from tests.comparing import assert_rows

register_pickle_by_value(__name__)


def made_up_service(request, start_row):
    """Fake report API that returns one row per request, echoing some of the request parameters."""
    params = json.loads(request["parameters"])
    if request["feed"] == "search":
        body = (
            {}
            if start_row
            else {"rows": [{"keys": [params["siteUrl"] + params["startDate"]]}]}
        )
    elif request["feed"] == "traffic":
        body = {"totalResults": 1, "rows": [[params["ids"], "3"]]}
    else:
        body = {
            "total": 1,
            "values": [
                {"time": params["filter"][-1][2], "keyword": params["filter"][0][2]}
            ],
        }
    return 200, json.dumps(body)


def made_up_lists(request, _):
    """Fake list API that returns one broken page per site, HTTP 403 for segments and empty results otherwise."""
    if request["resource"] == "segments":
        return 403, "Forbidden"
    samples = (
        [{"pageUrl": f"{request['site_url']}gone"}]
        if request["category"] == "notFound"
        else []
    )
    return 200, json.dumps({"urlCrawlErrorSample": samples})


def made_up_browser(url):
    """Fake browser that renders a page for one hotel and times out for all others."""
    if "hotel_name=Rose%20Inn" not in url:
        raise TimeoutError
    return card("The Rose Inn", ("red", 4))


@pytest.fixture
def run(spark, tmp_path, output):
    """Return a helper that appends rows to the input tables and runs a CLI command on them."""

    def write_inputs_and_run(*args, **tables):
        for table, rows in tables.items():
            write_input_file(tmp_path, table, rows)
        main([*map(str, args), "--inputs", str(tmp_path), "--output", output])

    return write_inputs_and_run


def test_fetched_data_is_loaded_and_not_refetched(spark, run, tmp_path, output):
    traffic_entry = {
        "client_id": 1,
        "sql_table_name": "views",
        "account_profile": "WP-5-1=77",
        "last_pull_date": "2021-2-1",
    }
    tables = {
        "search_registry": [make_search_client(1, "2021-02-01")],
        "traffic_registry": [traffic_entry],
        "traffic_catalog": [
            {
                "sql_table_name": "views",
                "dimensions": "ga:view",
                "metrics": "ga:sessions",
            }
        ],
        "list_responses": [
            listing(
                "profiles",
                {"items": [{"id": 77}]},
                account_id="5",
                property_id="WP-5-1",
            )
        ],
        "rank_registry": [
            make_rank_entry(
                "2021-01-18", json_file_name="own domain.json", spec_json=None
            )
        ],
    }
    spec_dir = tmp_path / "specs"
    spec_dir.mkdir()
    own_domain_entry = make_rank_entry(
        None, spec={"filter": [["domain", "eq", "acme.example"]]}
    )
    (spec_dir / "own domain.json").write_text(own_domain_entry["spec_json"])
    client = f"{__name__}:made_up_service"
    run(
        "fetch",
        "--run-date",
        "2021-02-03",
        "--client",
        client,
        "--connections",
        2,
        "--spec-folder",
        spec_dir,
        **tables,
    )
    run("load", "--run-date", "2021-02-03", "--spec-folder", spec_dir)
    assert_rows(
        read_table(spark, f"{output}/traffic/views").select("ga_view", "ga_sessions"),
        [("ga:77", 3.0)],
    )
    ranks_df = read_table(spark, f"{output}/rank/ranks")
    assert_rows(
        ranks_df.select("keyword", "time"), [("acme.example", day("2021-01-25"))]
    )

    run("fetch", "--run-date", "2021-02-04", "--client", client, "--connections", 2)
    run("load", "--run-date", "2021-02-04", "--feeds", "search")
    pages_df = read_table(spark, f"{output}/search/search_pages").select("pagepath")
    assert_rows(
        pages_df,
        [
            ("https://www.acme.example/2021-02-02",),
            ("https://www.acme.example/2021-02-03",),
        ],
    )
    pulls_df = (
        spark.read.parquet(f"{tmp_path}/report_responses.parquet")
        .select("pull_id", "feed")
        .distinct()
    )
    assert_rows(
        pulls_df, enumerate(["rank", "search", "traffic", "search", "traffic"], 1)
    )


def test_fetched_lists_populate_crawl_report_and_quarantine(
    spark, run, tmp_path, output
):
    write_input_file(tmp_path, "search_registry", [make_search_client(1, None)])
    write_input_file(
        tmp_path,
        "traffic_registry",
        [{"client_id": 1, "sql_table_name": "views", "account_profile": "odd"}] * 2,
    )
    write_input_file(tmp_path, "rank_registry", [])
    client_args = [
        "--client",
        f"{__name__}:made_up_lists",
        "--connections",
        "2",
        "--wait-seconds",
        "0",
    ]
    main(["fetch-lists", "--inputs", str(tmp_path), *client_args])

    run("query", "crawl_error_report")
    errors_df = spark.read.parquet(f"{output}/results/crawl_error_report")
    assert_rows(
        errors_df.select("error_category", "page_url"),
        [("notFound", "https://www.acme.example/gone")],
    )
    run("query", "response_quarantine", report_responses=[])
    quarantined_df = spark.read.parquet(f"{output}/quarantine/responses")
    assert_rows(
        quarantined_df.select("kind", "http_status", "body"),
        [("segments", 403, "Forbidden")],
    )


def test_rewind_backfills_late_rows_for_selected_clients_only(spark, run, output):
    def run_report(run_date, **tables):
        run("query", "search_incremental_report", "--run-date", run_date, **tables)
        published_df = read_table(spark, f"{output}/search_reports/search_pages")
        return published_df.selectExpr("client_id", "day(date)", "clicks")

    def make_log_rows():
        return [
            search(ts, client_id=client_id)
            for client_id in (1, 2)
            for ts in ("2021-01-31", "2021-02-01")
        ]

    registry = [make_search_client(client_id, "2021-01-31") for client_id in (1, 2)]
    assert_rows(
        run_report("2021-02-02", search_registry=registry, search_log=make_log_rows()),
        [(1, 1, 1), (2, 1, 1)],
    )
    run(
        "rewind",
        "search_reports",
        "--to",
        "2021-01-30",
        "--clients",
        1,
        search_log=make_log_rows(),
    )
    assert_rows(run_report("2021-02-03"), [(1, 31, 2), (1, 1, 2), (2, 1, 1)])
    assert_rows(
        run_report("2021-02-04", search_log=make_log_rows()),
        [(1, 31, 2), (1, 1, 2), (2, 1, 1)],
    )


def test_query_writes_result_in_requested_format(spark, run, output):
    log_rows = [search("2021-01-05"), search("2021-02-01")]
    run(
        "query",
        "search_device_report",
        "--run-date",
        "2021-02-03",
        "--format",
        "csv",
        search_log=log_rows,
    )
    result_df = spark.read.csv(
        f"{output}/results/search_device_report/2021-02-03", header=True
    )
    assert_rows(result_df.select("date", "query"), [("2021-01-05", "boots")])


def test_date_dependent_query_requires_run_date(run):
    with pytest.raises(SystemExit, match="needs --run-date"):
        run("query", "pending_day_plan")


def test_report_reads_specs_from_file(spark, run, tmp_path, output):
    specs_path = tmp_path / "reports.json"
    specs_path.write_text(
        json.dumps(
            [
                {
                    "name": "monthly",
                    "dataset": "search",
                    "grain": "month",
                    "measures": ["ctr"],
                }
            ]
        )
    )
    run(
        "report",
        specs_path,
        "--run-date",
        "2021-02-03",
        search_log=[search("2021-01-05")],
    )
    assert_rows(
        read_table(spark, f"{output}/custom_reports/monthly"),
        [(1, 0.1, day("2021-01-01"))],
    )


def test_imports_csv_sheet_fetches_hotels_and_exports_ratings(
    spark, run, tmp_path, output
):
    sheet_path = tmp_path / "hotels.csv"
    sheet_path.write_text(
        "Id,Name,City,State,Country,Category,City id,Note\n1,Rose Inn,,,,,7,new\nx,Elm,,,,,7,\n"
    )
    main(["import-sheet", "--sheet", str(sheet_path), "--output", output])
    assert_rows(
        spark.read.parquet(f"{output}/quarantine/locations").select(
            "hotel_name", "status"
        ),
        [("Elm", "no_id")],
    )

    client_args = [
        "--client",
        f"{__name__}:made_up_browser",
        "--connections",
        "2",
        "--wait-seconds",
        "0",
    ]
    for _ in range(2):
        main(
            [
                "fetch-hotels",
                "--sheet",
                str(sheet_path),
                "--inputs",
                str(tmp_path),
                "--run-date",
                "2021-02-03",
                *client_args,
            ]
        )
    fetches_df = spark.read.parquet(f"{tmp_path}/listing_pages.parquet").selectExpr(
        "fetch_id", "html IS NOT NULL"
    )
    assert_rows(fetches_df, [(1, False), (2, True), (3, False)])

    run("ratings", "--sheet", sheet_path)
    (export_path,) = Path(output, "ratings").glob("*.csv")
    assert export_path.read_text().splitlines()[1:] == [
        "1,Rose Inn,,,,,Red Diamond Award: 4"
    ]


def test_refresh_ratings_runs_end_to_end(run, tmp_path, output):
    sheet_path = tmp_path / "hotels.csv"
    sheet_path.write_text(
        "Id,Name,City,State,Country,Category,City id\n1,Rose Inn,,,,,7\n2,Elm,,,,,7\n"
    )
    client_args = ["--client", f"{__name__}:made_up_browser", "--connections", 2]
    run(
        "refresh-ratings",
        "--sheet",
        sheet_path,
        "--run-date",
        "2021-02-03",
        *client_args,
    )
    (export_path,) = Path(output, "rating_runs", "2021-02-03", "1", "ratings").glob(
        "*.csv"
    )
    assert export_path.read_text().splitlines()[1:] == [
        "1,Rose Inn,,,,,Red Diamond Award: 4"
    ]


def test_exports_table_changes_and_lists_superseded_folders(
    spark, tmp_path, output, capsys
):
    before_df, after_df = (
        spark.createDataFrame([(1, 1, 0), (2, n, 0)], "key int, value int, part int")
        for n in (2, 3)
    )
    table = Table(spark, output, before_df.schema, "part")
    table.append(before_df)
    initial_folders = table.current().folders()
    table.refresh(after_df, ["key", "part"])
    main(["export-table", output, f"{tmp_path}/changes", "--since", "1"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/changes"),
        [("left", 2, 2, 0), ("entered", 2, 3, 0)],
    )
    main(["superseded", output])
    assert capsys.readouterr().out.split() == initial_folders


def test_restore_rolls_back_table_and_appears_in_history(spark, output, capsys):
    first_df, second_df = (
        spark.createDataFrame([(n, n)], "value int, part int") for n in (5, 6)
    )
    table = Table(spark, output, first_df.schema, "part")
    table.append(first_df)
    table.append(second_df)
    main(["restore", output, "--commit", "1"])
    main(["history", output])
    assert capsys.readouterr().out.splitlines() == [
        "now at commit 3",
        "1 part=5",
        "2 part=6",
        "3 part=6",
    ]
    assert_rows(table.read(), [(5, 5)])


def test_pulls_are_counted_from_the_ledger(run, capsys):
    run(
        "pulls",
        "--feeds",
        "search",
        report_responses=make_search_pull(1, "2021-02-01", "/a"),
    )
    assert re.search(r"search\| +true\|", capsys.readouterr().out)


def test_stream_processes_available_data_and_stops(spark, run, output):
    run(
        "stream",
        "current_ratings",
        hotel_locations=[location(1, "Elm")],
        listing_pages=[fetch("Elm", card("Elm"))],
    )
    assert_rows(
        get_ratings_table(spark, output).read().select("location_id", "matched"),
        [(1, True)],
    )


def test_lists_queries_with_descriptions(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert "traffic_report" in descriptions
    assert all(description.endswith(".") for description in descriptions.values())
