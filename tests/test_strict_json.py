"""Tests for strict JSON validation of response bodies. All malformed bodies here are synthetic."""

import random

from pyspark.sql.functions import col

from sitetally.functions.json import is_json_object
from sitetally.operators.catalogs import extract_account_attributes
from sitetally.operators.responses import get_usable_pages
from sitetally.sources.page_readers import parse_valid_response
from tests.building import make_input_df, listing, make_response
from tests.comparing import assert_rows

SEED_BODIES = [
    "{}",
    ' {"rows":[{"keys":["/a\\"b"],"clicks":3.0e1}],"more":null}\n',
    '{"_seal":1,"a":{"b":[true,[]]}}',
]
JSON_FRAGMENTS = [
    *'{}[],:" \\\n\t0-.e',
    ',"error":"quota"',
    ',{"_seal":1}]',
    ',"read_to_end":true}<html>',
    ",{}",
    "null",
    "NaN",
]


def mutated_bodies(rng):
    body = rng.choice(SEED_BODIES)
    for _ in range(rng.randint(0, 3)):
        offset = rng.choice([len(body), rng.randint(0, len(body))])
        body = (
            body[:offset]
            + rng.choice(["", *JSON_FRAGMENTS])
            + body[offset + rng.choice([0, 0, 1, 99]) :]
        )
    return body


def test_is_json_object_matches_strict_parser_on_mutated_bodies(spark):
    rng = random.Random(1)
    bodies = {mutated_bodies(rng) for _ in range(20_000)} | {
        body + fragment for body in SEED_BODIES for fragment in JSON_FRAGMENTS
    }
    results = (
        spark.createDataFrame(zip(bodies), "body string")
        .select("body", is_json_object(col("body")))
        .collect()
    )
    assert sum(is_valid for _, is_valid in results) > 300
    assert [
        body
        for body, is_valid in results
        if is_valid != (parse_valid_response(200, body) is not None)
    ] == []


def test_account_attributes_preserve_numeric_literals(spark):
    values = [
        "12345678.5",
        "0.0001",
        "0.12345678901234567890123",
        "-1E+2",
        '{"z":[1.50,"2 \\" 3"],"a":10000000.0}',
    ]
    body = (
        '{"items":[{"7":"8.50\\\\",'
        + ",".join(f'"v{n}": {value}' for n, value in enumerate(values))
        + "}]}"
    )
    attributes_df = extract_account_attributes(
        make_input_df(spark, "list_responses", [listing("traffic_accounts", body)])
    )
    expected = [("7", "8.50\\"), *((f"v{n}", value) for n, value in enumerate(values))]
    assert_rows(attributes_df.select("attribute", "value"), expected)


def test_deduplicates_responses(spark):
    duplicate_response = make_response(1, 0, {})
    unique_response = make_response(2, 0, {})
    responses_df = make_input_df(
        spark,
        "report_responses",
        [
            duplicate_response,
            duplicate_response,
            unique_response,
            make_response(3, 0, "{},{}"),
        ],
    )
    assert_rows(get_usable_pages(responses_df).select("pull_id"), [(1,), (2,)])
