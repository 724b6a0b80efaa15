"""Search, traffic and keyword-rank analytics for many client sites."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path
from pkgutil import resolve_name

from sitetally.functions.listings import DEFAULT_SITE, ListingSite
from sitetally.operators.listings import (
    MAX_PAGE_AGE_DAYS,
    build_fetch_log,
    get_search_status,
)
from sitetally.operators.pulls import FEEDS
from sitetally.plans import fetching, rating_refresh
from sitetally.plans.custom_reports import parse_report_specs, publish_reports
from sitetally.plans.dimension_load import SearchReport, load_search_report
from sitetally.plans.exports import MATCH_RULES, export_ratings, import_location_sheet
from sitetally.plans.feeds import load_feeds, summarize_log
from sitetally.plans.late_hits import repair_traffic_report
from sitetally.plans.ledger import purge_lost_responses
from sitetally.plans.nightly import fetch_and_load
from sitetally.plans.store import FEED_BY_JOB, JobStore
from sitetally.queries.catalog import get_all_queries
from sitetally.session import build_session
from sitetally.sources.calls import make_browser_reader
from sitetally.sources.commits import (
    iter_changed_partitions,
    read_table,
    restore_commit,
    find_superseded_folders,
    read_table_changes,
)
from sitetally.sources.inputs import Inputs
from sitetally.sources.page_readers import ServiceReader
from sitetally.sources.retries import DEFAULT_CONNECTIONS, DEFAULT_RETRY_POLICY, Retries
from sitetally.sources.sheets import read_location_sheet
from sitetally.sources.spec_files import load_spec_files
from sitetally.streaming.catalog import STREAMS, build_stream


def _build_inputs(options: Namespace) -> Inputs:
    inputs = Inputs(build_session(), options.inputs)
    if getattr(options, "spec_folder", None):
        registry = load_spec_files(inputs["rank_registry"], options.spec_folder)
        return replace(inputs, overrides={"rank_registry": registry})
    return inputs


def _build_service_reader(options: Namespace) -> tuple[ServiceReader, Retries]:
    reader = ServiceReader(
        options.client, options.connections, getattr(options, "tasks_per_pull", 1)
    )
    return reader, Retries(wait_seconds=options.wait_seconds)


def fetch(options: Namespace) -> None:
    """Ask the services for all pending days and periods, and archive their answers."""
    inputs, (reader, retries) = _build_inputs(options), _build_service_reader(options)
    run = fetching.fetch_pending(
        inputs,
        options.output,
        options.run_date,
        reader,
        options.feeds,
        retries,
        options.refetch,
        options.wave_size,
    )
    run.log.groupBy("status").count().show()


def nightly(options: Namespace) -> None:
    """Fetch and load all three feeds."""
    entries = fetch_and_load(
        _build_inputs(options),
        options.output,
        options.run_date,
        *_build_service_reader(options),
        options.wave_size,
    )
    entries.groupBy("feed").sum(
        "requests", "skipped", "incomplete", "tries", "rows_loaded"
    ).show()


def load_search_by(options: Namespace) -> None:
    """Fetch and load the pending search days by any dimensions, into a table with marks of its own."""
    inputs = _build_inputs(options)
    wanted = SearchReport(tuple(options.dimensions), tuple(options.devices))
    run = load_search_report(
        inputs,
        options.output,
        options.run_date,
        wanted,
        *_build_service_reader(options),
        options.wave_size,
    )
    summarize_log({wanted.name: run}).show(truncate=False)


def repair_traffic(options: Namespace) -> None:
    """Publish the standard traffic report's newly closed days, and repair those that late hits have changed."""
    print(
        repair_traffic_report(
            _build_inputs(options), options.output, options.run_date
        ).path
    )


def fetch_lists(options: Namespace) -> None:
    """Ask the services for each client's crawl errors, profiles, segments, accounts and search engines."""
    retries = Retries(wait_seconds=options.wait_seconds)
    answers = fetching.fetch_lists(
        _build_inputs(options),
        options.client,
        options.connections,
        retries,
        options.wave_size,
    )
    answers.groupBy("resource", "http_status").count().show()


def load(options: Namespace) -> None:
    """Load the pending days and periods from the archived answers, and advance the marks."""
    runs = load_feeds(
        _build_inputs(options), options.output, options.run_date, options.feeds
    )
    summarize_log(runs).show(truncate=False)


def pulls(options: Namespace) -> None:
    """Bring the ledgers up to date with the archive, and count the complete and the incomplete pulls."""
    known = fetching.sync_and_read_pulls(
        _build_inputs(options), options.output, options.feeds
    )
    counts = {
        "*": "count",
        "tries": "sum",
        "failed_tries": "sum",
        "rows_received": "sum",
    }
    known.groupBy("feed", "complete").agg(counts).orderBy("feed", "complete").show()


def forget_lost(options: Namespace) -> None:
    """Take the responses that have left the archive for good out of the ledgers, so that a fetch asks for them anew."""
    for feed, count in purge_lost_responses(
        _build_inputs(options), options.output, options.feeds
    ).items():
        print(f"{feed}: forgot {count} responses")


def export_table(options: Namespace) -> None:
    """Copy a published table, or the rows that have changed since one of its commits, to a folder of plain files."""
    if options.since is None:
        rows = read_table(build_session(), options.table, options.commit)
    else:
        rows = read_table_changes(
            build_session(), options.table, options.since, options.commit
        )
    rows.write.save(options.to, options.format, header=True)


def history(options: Namespace) -> None:
    """List the commits of a published table, each with the partitions that it changed."""
    for number, partitions in iter_changed_partitions(build_session(), options.table):
        print(number, *partitions)


def restore(options: Namespace) -> None:
    """Give a published table, or some of its partitions, the rows of an earlier commit again."""
    restored = restore_commit(
        build_session(), options.table, options.commit, options.partitions
    )
    print(f"now at commit {restored.number}")


def superseded(options: Namespace) -> None:
    """List the folders of a published table that its last commits no longer read, so that you can expire them."""
    for folder in find_superseded_folders(
        build_session(), options.table, options.keep_commits
    ):
        print(folder)


def rewind(options: Namespace) -> None:
    """Set a job's marks back, so that its next run does the days or periods after them again."""
    inputs = _build_inputs(options)
    store = JobStore(inputs.spark, options.output, options.job)
    entries = store.current_registry(inputs)
    store.rewind(
        (
            entries.filter(entries.client_id.isin(options.clients))
            if options.clients
            else entries
        ),
        options.to,
    )


def report(options: Namespace) -> None:
    """Compute and publish the reports that a JSON file defines."""
    specs = parse_report_specs(options.specs.read_text(encoding="utf-8"))
    for table in publish_reports(
        _build_inputs(options), options.output, options.run_date, specs
    ).values():
        print(table.path)


def import_sheet(options: Namespace) -> None:
    """Validate a location sheet's CSV files, and store the good and the bad rows."""
    import_location_sheet(build_session(), options.sheet, options.output).groupBy(
        "status"
    ).count().show()


def fetch_hotels(options: Namespace) -> None:
    """Fetch the search page of each hotel of a location sheet that has no recent one."""
    inputs = _build_inputs(options)
    sheet = read_location_sheet(inputs.spark, options.sheet)
    stored = build_fetch_log(inputs.or_empty("listing_pages"))
    searches = get_search_status(
        sheet,
        stored,
        options.run_date,
        options.max_age_days,
        ListingSite(options.search_url),
    )
    read = make_browser_reader(
        options.client, options.connections, Retries(wait_seconds=options.wait_seconds)
    )
    pages = fetching.fetch_listing_pages(
        inputs, searches.filter("status != 'fresh'"), read, options.wave_size
    )
    pages.selectExpr(
        "count(html) AS fetched", "count_if(html IS NULL) AS failed"
    ).show()


def ratings(options: Namespace) -> None:
    """Export the rating of each hotel of a location sheet."""
    inputs = _build_inputs(options)
    sheet = read_location_sheet(inputs.spark, options.sheet)
    site = ListingSite(options.search_url)
    rated = export_ratings(
        sheet,
        inputs["listing_pages"],
        options.output,
        options.rule,
        site,
        options.card_folder,
    )
    rated.groupBy("diamond_rating").count().show(truncate=False)


def refresh_ratings(options: Namespace) -> None:
    """Fetch the due search pages of a location sheet, export the ratings, and count what changed."""
    inputs = _build_inputs(options)
    site = ListingSite(options.search_url)
    sheet = read_location_sheet(inputs.spark, options.sheet)
    read = make_browser_reader(
        options.client, options.connections, Retries(max_tries=1)
    )
    settings = {
        name: getattr(options, name) for name in ("rule", "max_age_days", "wave_size")
    }
    run = rating_refresh.refresh_ratings(
        sheet, inputs, options.output, options.run_date, read, site, **settings
    )
    outcomes = run.changes.selectExpr(
        "outcome", "NOT previous_rating <=> diamond_rating AS changed"
    )
    outcomes.groupBy(outcomes.columns).count().show()
    print(run.folder)


def stream(options: Namespace) -> None:
    """Keep a table up to date from the files that arrive in an input table's folder."""
    job = build_stream(
        options.table, _build_inputs(options), options.output, options.files_per_batch
    )
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()


def query(options: Namespace) -> None:
    """Run one of the ready-made queries and write its result to <output>/results/<name>."""
    run = get_all_queries()[options.name]
    accepted = inspect.signature(run).parameters
    if "run_date" in accepted and options.run_date is None:
        raise SystemExit(f"{options.name} needs --run-date")
    arguments = {
        name: getattr(options, name)
        for name in ("run_date", "output")
        if name in accepted
    }
    path = "/".join(
        str(part)
        for part in (options.output, "results", options.name, options.run_date)
        if part
    )
    run(build_session(), options.inputs, **arguments).write.save(
        path, format=options.format, header=True
    )
    print(path)


def queries(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, run in get_all_queries().items():
        print(f"{name:30}{inspect.getdoc(run).splitlines()[0]}")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("sitetally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "--inputs": {"required": True, "help": "the folder of the input tables"},
        "--output": {
            "required": True,
            "help": "the folder of the published tables, marks and logs",
        },
        "--run-date": {
            "required": True,
            "type": date.fromisoformat,
            "help": "today, as YYYY-MM-DD",
        },
        "--feeds": {"nargs": "+", "choices": FEEDS, "default": FEEDS},
        "--sheet": {
            "required": True,
            "help": "the location sheet: a CSV file, or a folder of them",
        },
        "--search-url": {
            "default": DEFAULT_SITE.search_url,
            "help": "the listing site's search, less hotel and city",
        },
        "--spec-folder": {
            "help": "the folder of the JSON files that the rank registry names"
        },
        "--client": {
            "required": True,
            "type": resolve_name,
            "help": "module:function that makes one remote call",
        },
        "--connections": {
            "type": int,
            "default": DEFAULT_CONNECTIONS,
            "help": "the most calls at a time",
        },
        "--wait-seconds": {
            "type": float,
            "default": DEFAULT_RETRY_POLICY.wait_seconds,
            "help": "after the first failure",
        },
        "--wave-size": {
            "type": int,
            "default": fetching.FETCH_BATCH_SIZE,
            "help": "the requests that are archived together",
        },
        "--tasks-per-pull": {
            "type": int,
            "default": 1,
            "help": "fetch a rank or traffic pull's pages side by side",
        },
        "--rule": {"choices": MATCH_RULES, "default": "fuzzy"},
        "--max-age-days": {
            "type": int,
            "default": MAX_PAGE_AGE_DAYS,
            "help": "older pages are fetched again",
        },
        "--format": {"choices": ("parquet", "csv", "json"), "default": "parquet"},
    }

    def add(action: Callable[[Namespace], None], *flags: str) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        purpose = action.__doc__
        command = commands.add_parser(name, help=purpose, description=purpose)
        command.set_defaults(action=action)
        for flag in flags:
            command.add_argument(flag, **shared[flag])
        return command

    dated = ("--inputs", "--output", "--run-date")
    remote = ("--client", "--connections", "--wait-seconds", "--wave-size")
    command = add(
        fetch, *dated, "--feeds", "--spec-folder", "--tasks-per-pull", *remote
    )
    command.add_argument(
        "--refetch",
        action="store_true",
        help="also ask for what already has a complete pull",
    )
    add(fetch_lists, "--inputs", *remote)
    add(load, *dated, "--feeds", "--spec-folder")
    add(nightly, *dated, "--spec-folder", "--tasks-per-pull", *remote)
    add(pulls, "--inputs", "--output", "--feeds")
    add(forget_lost, "--inputs", "--output", "--feeds")
    add(repair_traffic, *dated)

    command = add(export_table, "--format")
    command.add_argument("table", help="the table's folder")
    command.add_argument("to", help="a folder that does not exist yet")
    command.add_argument("--commit", type=int, help="the number of an earlier state")
    command.add_argument(
        "--since",
        type=int,
        help="only the rows that have left or entered since this commit",
    )

    add(history).add_argument("table", help="the table's folder")

    command = add(restore)
    command.add_argument("table", help="the table's folder")
    command.add_argument(
        "--commit",
        required=True,
        type=int,
        help="the number of the state to go back to",
    )
    command.add_argument(
        "--partitions", nargs="+", help="only these, as `history` names them"
    )

    command = add(superseded)
    command.add_argument("table", help="the table's folder")
    command.add_argument(
        "--keep-commits", type=int, default=1, help="how many states must stay readable"
    )

    command = add(load_search_by, *dated, *remote)
    command.add_argument("dimensions", nargs="+", help="such as query and page")
    command.add_argument(
        "--devices", nargs="+", default=(), help="ask for each of these separately"
    )

    command = add(rewind, "--inputs", "--output")
    command.add_argument("job", choices=FEED_BY_JOB)
    command.add_argument(
        "--to",
        required=True,
        type=date.fromisoformat,
        help="the last day that stays as it is",
    )
    command.add_argument("--clients", nargs="+", type=int, help="only these client ids")

    add(report, *dated).add_argument("specs", type=Path, help="a JSON list of reports")
    add(import_sheet, "--sheet", "--output")

    add(
        fetch_hotels,
        "--sheet",
        "--inputs",
        "--run-date",
        "--search-url",
        "--max-age-days",
        *remote,
    )
    rating = ("--sheet", "--search-url", "--rule")
    add(
        refresh_ratings,
        *dated,
        *rating,
        "--max-age-days",
        "--client",
        "--connections",
        "--wave-size",
    )

    command = add(ratings, "--inputs", "--output", *rating)
    command.add_argument(
        "--card-folder",
        help="where the cards of parsed pages are kept from one export to the next",
    )

    command = add(stream, "--inputs", "--output")
    command.add_argument("table", choices=STREAMS)
    command.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes'; else catch up and stop",
    )
    command.add_argument("--files-per-batch", type=int)

    command = add(query, "--inputs", "--output", "--format")
    command.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help="one of those that `queries` lists",
    )
    command.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="today, which also names the result's subfolder",
    )

    add(queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sitetally").setLevel(logging.INFO)
    options.action(options)
