import csv
import random
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, groupby
from operator import itemgetter
from pathlib import Path

import pytest

from sitetally.operators.listings import extract_first_card_texts
from sitetally.plans.exports import RATING_HEADERS, import_location_sheet
from sitetally.queries import listings
from sitetally.sources.sheets import LOCATION_COLUMNS, write_sheet
from tests import brute_force
from tests.building import (
    at,
    card,
    fetch,
    make_input_df,
    location,
    read_rows,
    write_inputs,
)
from tests.comparing import assert_rows

get_location_fields = itemgetter("location_id", "hotel_name", "city_id")


def make_edge_case_tables():
    rng = random.Random(4)
    sheet = [
        *[location(1, "abcde")] * 2,
        location(2, "Café Roma"),
        location(3, "Hotel"),
        location(4, "Second Best"),
        location(4, "Never Fetched"),
        location(5, None),
        location(6, "No City", None),
        location(7, "Cardless"),
        location(8, 'A & B, "Quoted"\nInn', city=" Padded "),
        location(9, "ROMA cafe"),
        location(10, "!!!"),
        location(11, "!!!"),
    ]
    polled_pages = [
        fetch(
            "Polled",
            rng.choice([None, "", *[card("P", ("red", 1))] * 5, card("P")]),
            at("2021-01-01") + timedelta(hours=n // 3),
        )
        for n in range(200)
    ]
    pages = [
        fetch("abcde", card("abcde", ("red", 5)), "2020-12-01"),
        fetch("abcde", card("abcdx", ("red", 2))),
        fetch("abcde", None, "2021-02-01"),
        fetch("Café Roma", card("Café Roma", ("black", 3))),
        fetch("", card(None)),
        fetch(
            "Second Best",
            card("Other")
            + card(None)
            + card("best second", ("red", 4))
            + card("Second Best"),
        ),
        fetch("Cardless", "<p>Nothing found</p>"),
        fetch('A &amp; B, "Quoted" Inn', card('A &amp; B, "Quoted" Inn')),
    ]
    return {"hotel_locations": sheet, "listing_pages": pages + polled_pages}


@pytest.fixture(scope="module", params=["sample tables", "odd rows"])
def folder(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample tables":
        return data_dir
    return write_inputs(
        spark, tmp_path_factory.mktemp("listings"), **make_edge_case_tables()
    ).folder


@pytest.fixture(scope="module")
def sheet(folder):
    return read_rows(folder, "hotel_locations")


@pytest.fixture(scope="module")
def pages(folder):
    return read_rows(folder, "listing_pages")


@pytest.fixture(scope="module")
def matches(sheet, pages):
    latest_pages = brute_force.get_latest_pages(pages)
    return {
        key: brute_force.match(*key[1:], latest_pages)
        for key in map(get_location_fields, sheet)
    }


def get_cards_by_location(sheet, pages):
    latest_pages = brute_force.get_latest_pages(pages)
    page_by_location = {
        key: latest_pages.get(brute_force.build_lookup_url(*key[1:]))
        for key in map(get_location_fields, sheet)
    }
    return {
        key: brute_force.cards(page["html"])
        for key, page in page_by_location.items()
        if page
    }


def test_listing_card_extract(spark, folder, pages):
    expected = [
        (page["fetch_id"], page["url"], *brute_force.parse_first_card(page["html"]))
        for page in pages
    ]
    assert_rows(listings.listing_card_extract(spark, folder), expected)


def test_listing_match_status(spark, folder, matches):
    assert_rows(
        listings.listing_match_status(spark, folder),
        [(*key, *match[:5]) for key, match in matches.items()],
    )


@pytest.mark.parametrize(
    ("query", "verdict"),
    [(listings.rating_report_contains, 3), (listings.rating_report_fuzzy, 4)],
)
def test_rating_reports_and_csv_exports(
    spark, folder, sheet, matches, output, query, verdict
):
    get_report_fields = itemgetter(*LOCATION_COLUMNS[:6])
    expected = [
        (*get_report_fields(row), matches[get_location_fields(row)][5])
        for row in sheet
        if matches[get_location_fields(row)][verdict]
    ]
    assert_rows(query(spark, folder, output), expected)

    exported_rows = []
    for part_path in Path(output, "ratings").glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == list(RATING_HEADERS.values())
        exported_rows += rows
    assert sorted(exported_rows) == sorted(
        ["" if value is None else str(value) for value in row] for row in expected
    )
    excluded_df = spark.read.parquet(f"{output}/ratings_left_out")
    assert excluded_df.filter("status like 'no_%'").count() == len(sheet) - len(
        expected
    )


def test_name_pair_scores(spark, folder, sheet, pages):
    pairs = {
        (name, cards[0][1])
        for (_, hotel_name, _), cards in get_cards_by_location(sheet, pages).items()
        for name in (hotel_name, brute_force.clean_name(hotel_name))
        if cards and cards[0][1] is not None
    }
    assert_rows(
        listings.name_pair_scores(spark, folder),
        [(*pair, *brute_force.similarity_scores(*pair)) for pair in pairs],
    )


def test_listing_best_card(spark, folder, sheet, pages):
    expected = []
    for key, cards in get_cards_by_location(sheet, pages).items():
        names = (key[1], brute_force.clean_name(key[1]))
        scored_cards = [
            (
                *key,
                position,
                len(cards),
                listed_name,
                max(brute_force.token_sort(name, listed_name) for name in names),
                rating,
            )
            for position, (_, listed_name, rating) in enumerate(cards, 1)
            if listed_name is not None
        ]
        expected += sorted(
            (row for row in scored_cards if row[6] > 80), key=lambda row: -row[6]
        )[:1]
    assert_rows(listings.listing_best_card(spark, folder), expected)


def test_rating_history(spark, folder, pages, any_hot_keys):
    expected = []
    pages_with_cards = (
        page
        for page in sorted(pages, key=itemgetter("fetched_at", "fetch_id"))
        if brute_force.cards(page["html"])
    )
    for url, fetches in brute_force.grouped(
        pages_with_cards, itemgetter("url")
    ).items():
        runs = [
            (rating, list(run))
            for rating, run in groupby(
                fetches, lambda page: brute_force.parse_first_card(page["html"])[2]
            )
        ]
        start_times = [*(run[0]["fetched_at"] for _, run in runs), None]
        expected += [
            (url, n + 1, rating, start_times[n], start_times[n + 1], len(run))
            for n, (rating, run) in enumerate(runs)
        ]
    assert_rows(listings.rating_history(spark, folder), expected)


def test_duplicate_location_clusters(spark, folder, sheet):
    edges = [
        (left["location_id"], right["location_id"])
        for left, right in combinations(
            [row for row in sheet if None not in get_location_fields(row)], 2
        )
        if left["city_id"] == right["city_id"]
        and brute_force.token_sort(left["hotel_name"], right["hotel_name"]) > 80
    ]
    clusters = brute_force.components((row["location_id"] for row in sheet), edges)
    expected = [
        (node, min(cluster), len(cluster)) for node, cluster in clusters.items()
    ]
    assert_rows(listings.duplicate_location_clusters(spark, folder), expected)


def test_approx_similar_names_finds_all_pairs(spark, folder, sheet, pages):
    hotel_names, listed_names = (
        {" ".join(brute_force.tokens(name)) for name in names if name is not None}
        for names in (
            [row["hotel_name"] for row in sheet],
            [brute_force.parse_first_card(page["html"])[1] for page in pages],
        )
    )
    pairs = (
        (hotel, name, brute_force.trigram_similarity(hotel, name))
        for hotel in hotel_names
        for name in listed_names
    )
    expected = [
        (hotel, name, float(similarity))
        for hotel, name, similarity in pairs
        if similarity >= Fraction(4, 5)
    ]
    assert_rows(listings.approx_similar_names(spark, folder), expected)


def test_location_sheet_csv_round_trip(spark, tmp_path, output):
    names = [
        'a,"b"',
        "back\\slash\\",
        '\\"',
        " padded ",
        "two\nlines",
        "cr\r\nlf\r",
        "#1 旅館 🏕",
        '""',
        "null",
    ]
    rows = [
        *(location(n, name) for n, name in enumerate(names)),
        location(20, ""),
        location(21, "x", ""),
        location(21, "y"),
    ]
    write_sheet(
        make_input_df(spark, "hotel_locations", rows),
        str(tmp_path / "sheet"),
        {name: name.title() + "?" for name in LOCATION_COLUMNS},
    )
    imported_df = import_location_sheet(spark, str(tmp_path / "sheet"), output)
    rejected_rows = [
        (20, None, "no_name"),
        (21, "x", "no_city_id"),
        (21, "y", "repeated_id"),
    ]
    assert_rows(
        imported_df.select("location_id", "hotel_name", "status"),
        [*((n, name, "ok") for n, name in enumerate(names)), *rejected_rows],
    )
    assert spark.read.parquet(f"{output}/locations").count() == len(names)
    assert spark.read.parquet(f"{output}/quarantine/locations").count() == len(
        rejected_rows
    )


def test_extract_first_card_texts_returns_visible_text(spark):
    expected_text_by_html = {
        "<p>1 <b>El</b>m<br>B&amp;B</p>": "1 Elm\nB&B",
        "a<!-- <p> -->b<script>'<p>'</script >c<STYLE>p{}</STYLE><H3 title='>'>d</H3>": "abc\nd",
        " Café\n&nbsp;\u2003 Roi <li> </li>&lt;br&gt;&amp;amp; &am<i>p;</i>": "Café Roi\n<br>&amp; &amp;",
        "<img>": "",
    }
    pages = [
        fetch(str(n), f'<div class="rs_media_content">{html}</div><p>after</p>')
        for n, html in enumerate(expected_text_by_html)
    ]
    texts_df = extract_first_card_texts(
        make_input_df(
            spark,
            "listing_pages",
            [*pages, fetch("none", "<p>No results</p>"), fetch("x", None)],
        )
    )
    assert_rows(
        texts_df.select("fetch_id", "card_text"),
        zip((page["fetch_id"] for page in pages), expected_text_by_html.values()),
    )
