"""Tests for the listing card cache and the job that fetches due pages and refreshes hotel ratings."""

from pathlib import Path

import pytest

from sitetally.functions.html import html_to_text
from sitetally.plans import cards
from sitetally.plans.exports import export_ratings
from sitetally.plans.rating_refresh import refresh_ratings
from sitetally.sources.archives import ArchiveTable
from sitetally.sources.calls import make_browser_reader
from sitetally.sources.inputs import Inputs
from sitetally.sources.retries import Retries
from tests.building import (
    RUN_DATE,
    card,
    write_input_file,
    fetch,
    make_input_df,
    location,
    corrupt_row_group,
)
from tests.comparing import assert_rows

RED_3 = "Red Diamond Award: 3"
RED_4 = "Red Diamond Award: 4"


@pytest.fixture
def parsed(monkeypatch):
    """Record the fetch ID of every page passed to the parser."""
    fetch_ids = []
    original_first_cards = cards.first_cards

    def spy_first_cards(pages, site):
        fetch_ids.extend(row.fetch_id for row in pages.collect())
        return original_first_cards(pages, site)

    monkeypatch.setattr(cards, "first_cards", spy_first_cards)
    return fetch_ids


def make_fake_listing_site(pages_by_name, call_log_path):
    """Return a reader for a fake listing site that serves pages by hotel name and logs each requested name."""

    def render(url):
        name = url.split("hotel_name=")[1].split("&")[0]
        with call_log_path.open("a") as file:
            file.write(f"{name}\n")
        return pages_by_name[name]

    return make_browser_reader(render, 2, Retries(max_tries=1))


def read_exported_ratings(export_dir):
    return sorted(
        line
        for part_file in Path(export_dir, "ratings").glob("*.csv")
        for line in part_file.read_text().splitlines()[1:]
    )


def test_parses_only_latest_page_per_requested_search_and_caches_it(
    spark, tmp_path, parsed
):
    locations_df = make_input_df(
        spark, "hotel_locations", [location(1, "Elm"), location(2, "Oak")]
    )
    pages = [
        fetch("Elm", card("Elm", ("red", 3))),
        fetch("Elm", card("Elm", ("red", 4))),
        fetch("Oak", "No results"),
    ]
    pages += [fetch("Elm", None, "2021-01-09"), fetch("Unwanted", card("Unwanted"))]
    for run_name in ("first", "second"):
        pages_df = make_input_df(spark, "listing_pages", pages)
        card_cache_dir = f"{tmp_path}/cards"
        report_df = export_ratings(
            locations_df, pages_df, f"{tmp_path}/{run_name}", card_folder=card_cache_dir
        )
        assert_rows(report_df.select("location_id", "diamond_rating"), [(1, RED_4)])
        assert sorted(parsed) == [page["fetch_id"] for page in pages[1:3]]


def test_refresh_fetches_each_due_search_once_and_rerun_retries_only_failures(
    spark, tmp_path, output, parsed
):
    names = ["Fresh", "Better", "Better", "Closed", "Down", "New", None]
    locations_df = make_input_df(
        spark,
        "hotel_locations",
        [*(location(*row) for row in enumerate(names)), location(0, "Fresh")],
    )
    fetch_dates = {
        "Fresh": "2021-01-04",
        "Better": "2021-01-03",
        "Closed": "2020-12-01",
        "Down": "2020-12-01",
    }
    old_pages_path = write_input_file(
        tmp_path,
        "listing_pages",
        [
            fetch(name, card(name, ("red", 3)), fetch_dates[name])
            for name in fetch_dates
        ],
    )
    inputs = Inputs(spark, str(tmp_path))
    call_log_path = tmp_path / "calls"
    reader = make_fake_listing_site(
        {
            "Closed": card("Zzz"),
            **{name: card(name, ("red", 4)) for name in ("Better", "New")},
        },
        call_log_path,
    )

    first_run = refresh_ratings(locations_df, inputs, output, RUN_DATE, reader)
    assert_rows(
        first_run.changes.select(
            "location_id", "outcome", "previous_rating", "diamond_rating"
        ),
        [
            (0, "fresh", RED_3, RED_3),
            *((location_id, "fetched", RED_3, RED_4) for location_id in (1, 2)),
            (3, "fetched", RED_3, None),
            (4, "failed", RED_3, RED_3),
            (5, "fetched", None, RED_4),
            (6, "no_url", None, None),
        ],
    )
    assert inputs["listing_pages"].count() == 8

    corrupt_row_group(old_pages_path)
    second_run = refresh_ratings(locations_df, inputs, output, RUN_DATE, reader)
    assert sorted(call_log_path.read_text().split()) == [
        "Better",
        "Closed",
        "Down",
        "Down",
        "New",
    ]
    assert len(parsed) == len(set(parsed)) == 7
    assert (
        second_run.folder != first_run.folder
        and len(read_exported_ratings(first_run.folder)) == 6
    )
    assert read_exported_ratings(second_run.folder) == read_exported_ratings(
        first_run.folder
    )


def test_interrupted_refresh_keeps_completed_batches(
    spark, tmp_path, output, monkeypatch
):
    names = ["Ash", "Elm", "Oak"]
    call_log_path = tmp_path / "calls"
    original_append = ArchiveTable.append
    locations_df = make_input_df(
        spark, "hotel_locations", [location(*row) for row in enumerate(names)]
    )
    job_args = (
        locations_df,
        Inputs(spark, str(tmp_path)),
        output,
        RUN_DATE,
        make_fake_listing_site({name: card(name) for name in names}, call_log_path),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            ArchiveTable, "append", lambda *args: original_append(*args) or 1 / 0
        )
        refresh_ratings(*job_args, wave_size=2)
    outcomes_df = (
        refresh_ratings(*job_args, wave_size=2)
        .changes.dropna(subset="diamond_rating")
        .select("outcome")
    )
    assert_rows(outcomes_df, zip(["fresh", "fresh", "fetched"]))
    assert sorted(call_log_path.read_text().split()) == names


def test_decodes_character_references_of_any_length():
    # These synthetic references exceed Python's digit limit for string-to-int conversion.
    references = [
        f"&#{'9' * 5_000};",
        f"&#{'0' * 5_000}65;",
        f"&#{'0' * 5_000}",
        f"&#x{'F' * 5_000};",
        "&#00000066;",
    ]
    assert html_to_text(" ".join(references)) == "\ufffd A \ufffd \ufffd B"
