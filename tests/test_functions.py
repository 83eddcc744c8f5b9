from datetime import date, datetime
from decimal import Decimal

import pytest

from mastermill.functions import filenames, predicates, times, values
from mastermill.functions.sql import first_matching_label, literal
from tests.helpers import create_df


def assert_maps(spark, build_expr, cases):
    """Assert that the expression from ``build_expr`` maps each key in ``cases`` to its value."""
    input_df = create_df(spark, [(text,) for text in cases], "text STRING")
    assert dict(input_df.selectExpr("text", build_expr("text")).collect()) == cases


def evaluate(spark, expression):
    return spark.range(1).selectExpr(expression).first()[0]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${spark.app.name}", "a\nb", "%_", ""]
)
def test_literal_round_trips_any_string(spark, text):
    assert evaluate(spark, literal(text)) == text


def test_first_matching_label_evaluates_conditions_in_order(spark):
    assert (
        evaluate(
            spark, first_matching_label({"a": "NULL = 1", "b": "true", "c": "true"})
        )
        == "b"
    )
    assert evaluate(spark, first_matching_label({"a": "false"})) is None
    assert evaluate(spark, first_matching_label({}, otherwise="z")) == "z"


def test_one_of_matches_exactly_and_never_returns_null(spark):
    cases = {"08": True, "8": False, "08 ": False, "": False, None: False}
    assert_maps(spark, lambda column: predicates.one_of(column, ["08", "BC"]), cases)
    assert_maps(
        spark, lambda column: predicates.one_of(column, []), dict.fromkeys(cases, False)
    )


def test_exclusion_predicates_keep_nulls(spark):
    cases = {"ST": False, "st": True, "": True, None: True}
    assert_maps(spark, lambda column: predicates.none_of(column, ["ST"]), cases)
    assert_maps(spark, lambda column: predicates.is_distinct_from(column, "ST"), cases)


def test_parses_dates(spark):
    leap_day = [
        "20240229",
        "2024-02-29",
        "2024-02-29T23:59:59-11:00",
        "2024-02-29 any\nthing",
    ]
    invalid = [
        "20230229",
        "00000000",
        "0000-01-01",
        "2024-2-9",
        " 20240229",
        "20240229\n",
        "",
    ]
    cases = dict.fromkeys(leap_day, date(2024, 2, 29)) | dict.fromkeys(
        [*invalid, "२०२४०२२९", None]
    )
    assert_maps(
        spark, values.parse_date, cases | {"00010101": date.min, "99991231": date.max}
    )


def test_parses_numbers(spark):
    valid = {
        " 2,5 ": Decimal("2.5"),
        "-007": -7,
        "999999999999.999999": Decimal("1e12") - Decimal("1e-6"),
    }
    invalid = [
        "n/a",
        "",
        "1.",
        ".5",
        "+1",
        "1e3",
        "1,000.5",
        "1234567890123",
        "0.1234567",
        "\t1",
    ]
    assert_maps(spark, values.parse_number, valid | dict.fromkeys([*invalid, None]))
    assert_maps(
        spark, values.positive_number, {"0,5": 0.5, "0": None, "-1": None, "x": None}
    )


def test_converts_weights_to_kilograms(spark):
    cases = {"KG": 2.0, "G": 0.002, "LB": 0.90718474, "kg": None, None: None}
    assert_maps(spark, lambda unit: values.kilograms("2", unit), cases)


def test_validates_barcodes(spark):
    cases = dict.fromkeys(
        ["96385074", "036000291452", "4006381333931", "04006381333931"], "valid"
    )
    cases |= dict.fromkeys(["9638507", "96385074 ", "9638507A"], "malformed")
    cases |= {"96385075": "bad_check_digit", "00000000": "placeholder"}
    assert_maps(spark, values.barcode_status, cases)


def test_word_tokens_are_ascii_only(spark):
    cases = {
        "bag, 5kg BAG": ["5KG", "BAG"],
        "Straße": ["E", "STRA"],
        "-": [],
        None: None,
    }
    assert_maps(spark, values.words, cases)


def test_checked_product_is_null_on_overflow_unless_a_factor_is_zero(spark):
    large = f"{2**40}L"
    assert evaluate(spark, values.checked_product([large, "3"])) == 3 * 2**40
    assert evaluate(spark, values.checked_product([large, large])) is None
    assert evaluate(spark, values.checked_product([large, large, "0"])) == 0


def test_parses_version_from_filename(spark):
    unversioned = dict.fromkeys(
        ["a.json", "a_120240310023000.json", "a_20240310023000.json.tmp"]
    )
    valid = "a_20240310023000.json"
    invalid = "a_20240310235960.json"
    assert_maps(
        spark,
        filenames.file_version,
        unversioned | {valid: valid[2:16], invalid: invalid[2:16]},
    )
    timestamps_by_filename = unversioned | {
        valid: datetime(2024, 3, 10, 2, 30),
        invalid: None,
    }
    assert_maps(spark, filenames.version_time, timestamps_by_filename)


def test_durations_ignore_daylight_saving_and_are_floored(spark):
    before = "TIMESTAMP_NTZ '2024-03-10 00:00:00'"
    after = "TIMESTAMP_NTZ '2024-03-11 00:00:00.5'"
    assert evaluate(spark, times.seconds_between(before, after)) == 86_400
    assert evaluate(spark, times.seconds_between(after, before)) == -86_401
