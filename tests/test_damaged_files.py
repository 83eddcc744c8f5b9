"""Fuzz the JSON and CSV readers with synthetic corrupt files against strict Python parsers."""

import random

import pytest
from mastermill.sources.csv_files import extract_csv_records
from mastermill.sources.envelopes import extract_documents
from tests import brute_force as slow
from tests.helpers import assert_same_rows, to_json_payload, create_df, make_material

FILES_SCHEMA = "filename STRING, body STRING"
JSON_FUZZ_FRAGMENTS = [
    *'{}[]",:\\ \n0-.e',
    "",
    "null",
    "[]",
    "{}",
    '""',
    "1.50",
    "}]}",
    "],",
]
CSV_FUZZ_FRAGMENTS = [*'",\n\r a\\', '""', "\r\n", '"a,\nb"', ","]


@pytest.fixture(scope="module")
def damaged_json():
    rng = random.Random(6)
    valid_body = to_json_payload(
        make_material("1", name=-1.5e-7, created={"time": "10:00:01.5"}),
        {"sales": [{}]},
    )
    files = []
    for file_index in range(4000):
        body = valid_body
        for _ in range(rng.randint(1, 2)):
            start = rng.choice(
                [position for position, char in enumerate(body) if not char.isalpha()]
            )
            end = start + rng.choice([0, 1, 1, 2, rng.randrange(60)])
            body = body[:start] + rng.choice(JSON_FUZZ_FRAGMENTS) + body[end:]
        files.append({"filename": f"{file_index}.json", "body": body})
    return files


def test_fuzzed_json_values_match_reference_parser(spark, damaged_json):
    fields = ("materialnumber", "name", "created.time")
    expected = [
        {"filename": file["filename"]}
        | {path: slow.field(document, path) for path in fields}
        for file in damaged_json
        for document in slow.parse_documents(file)
    ]
    docs_df = extract_documents(create_df(spark, damaged_json, FILES_SCHEMA))
    assert_same_rows(
        docs_df.selectExpr("filename", *(f"{p} AS `{p}`" for p in fields)), expected
    )


def test_fuzzed_csv_records_match_reference_parser(spark):
    rng = random.Random(7)
    bodies = {
        "h\n" + "".join(rng.choices(CSV_FUZZ_FRAGMENTS, k=rng.randrange(9)))
        for _ in range(6000)
    }
    expected = []
    for body in bodies:
        records = slow.parse_csv_records(body) or []
        if all(len(record) == 2 for record in records):
            expected += [{"csv_name": body, "a": a, "b": b} for a, b in records]
    assert len(expected) > 100
    assert_same_rows(
        extract_csv_records(create_df(spark, zip(bodies, bodies), FILES_SCHEMA), "ab"),
        expected,
    )
