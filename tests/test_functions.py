from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from shelfline.functions import clock, geo, text
from shelfline.functions.boxes import with_box
from tests.support import at, frame, collect_sorted_rows


def assert_expression_results(spark, schema, expression, cases):
    """Check ``expression`` against ``cases``, given as ``(*input_values, expected)`` tuples."""
    indexed_rows = [(index, *case[:-1]) for index, case in enumerate(cases)]
    result = collect_sorted_rows(
        frame(spark, f"number int, {schema}", indexed_rows), "number", expression
    )
    assert [value for _, value in result] == [case[-1] for case in cases]


def test_parse_whole_number(spark):
    valid_cases = [("7", 7), (" 07 ", 7), ("999999999", 999_999_999)]
    invalid_inputs = [
        "",
        " ",
        "-7",
        "+7",
        "7.0",
        "7,5",
        "7 pzas",
        "7\n",
        "\t7",
        "٧",
        "1234567890",
        None,
    ]
    cases = valid_cases + [(value, None) for value in invalid_inputs]
    assert_expression_results(
        spark, "text string", text.parse_whole_number(col("text")), cases
    )


def test_default_if_blank_replaces_only_null_empty_or_ascii_spaces(spark):
    cases = [
        (None, "-"),
        ("", "-"),
        ("  ", "-"),
        ("\t", "\t"),
        ("\xa0", "\xa0"),
        (" a", " a"),
    ]
    assert_expression_results(
        spark, "text string", text.default_if_blank(col("text"), "-"), cases
    )


def test_comma_separated_part_is_untrimmed_and_null_when_missing(spark):
    parts = array(*(text.comma_separated_part(col("text"), index) for index in (0, 1)))
    cases = [
        ("A,B,C", ["A", "B"]),
        (" A ,", [" A ", ""]),
        ("A", ["A", None]),
        ("", ["", None]),
        (None, [None, None]),
    ]
    assert_expression_results(spark, "text string", parts, cases)


def test_label_by_keyword_uses_first_listed_match(spark):
    label = text.label_by_keyword(col("text"), {"familiar": "F", "personal": "P"})
    cases = [
        ("PERSONAL o Familiar", "F"),
        ("unipersonales", "P"),
        ("otro", None),
        (None, None),
    ]
    assert_expression_results(spark, "text string", label, cases)


def test_strip_accents(spark):
    cases = [("góndola", "gondola"), ("góndola", "gondola"), ("Ñü ệ ø", "Nu e ø")]
    assert_expression_results(
        spark, "text string", text.strip_accents(col("text")), cases
    )


def test_duration_truncates_timestamps_to_seconds(spark):
    cases = [
        (at("2025-01-01 12:00:00.9"), at("2025-01-01 12:01:30.1"), 1.5),
        (at("2025-01-02"), at("2025-01-01"), -1440.0),
        (at("1969-12-31 23:59:30.5"), at("1970-01-01 00:00:30.5"), 1.0),
        # This interval spans a one-hour DST gap in the session time zone.
        (at("2025-03-09 01:30"), at("2025-03-09 03:30"), 120.0),
        (None, at("2025-01-01"), None),
    ]
    minutes = clock.duration_minutes(col("a"), col("b"))
    assert_expression_results(spark, "a timestamp_ntz, b timestamp_ntz", minutes, cases)


@pytest.mark.parametrize(
    "function, expected",
    [
        (clock.hour_start, at("2025-03-09 02:00")),
        (clock.week_start, date(2025, 3, 3)),
        (clock.month_start, date(2025, 3, 1)),
    ],
)
def test_period_start_handles_timestamp_in_dst_gap(spark, function, expected):
    assert_expression_results(
        spark,
        "t timestamp_ntz",
        function(col("t")),
        [(at("2025-03-09 02:59:59.9"), expected)],
    )


def test_distance_requires_two_valid_locations(spark):
    endpoints = geo.location(col("a"), col("b")), geo.location(col("c"), col("d"))
    cases = [
        (20.5, -100.0, 20.5, -100.0, 0.0),
        (0.0, 179.5, 0.0, -179.5, 111_195.0),
        (10.0, 10.0, -10.0, -170.0, 20_015_087.0),
        (0.0, 0.0, 1.0, 1.0, None),
        (-100.0, 20.0, 1.0, 1.0, None),
        (float("nan"), 20.0, 1.0, 1.0, None),
        (None, 20.0, 1.0, 1.0, None),
    ]
    assert_expression_results(
        spark,
        "a double, b double, c double, d double",
        F.round(geo.distance_m(*endpoints)),
        cases,
    )


def test_unparseable_box_fields_are_null(spark):
    # Synthetic boxes, deliberately malformed for this test.
    cases = {
        '{"x_max":3, "extra":[1], "x_min":1}': (1.0, 3.0, 2.0),
        '{"x_min": 5, "x_max": 1}': (5.0, 1.0, 3.0),
        '{"x_min": "1", "x_max": 3}': (None, 3.0, None),
        '{"x_min": "NaN", "x_max": 3}': (None, 3.0, None),
        '{"x_min": {"x_max": 9}, "x_max": 3}': (None, 3.0, None),
        '{"X_MIN": 1, "x_max": 3}': (None, 3.0, None),
        '{"x_min": 1, "x_max": 3': (None, None, None),
        "[1, 2, 3, 4]": (None, None, None),
        "": (None, None, None),
        None: (None, None, None),
    }
    boxes_df = with_box(
        frame(spark, "bounding_box string", [(case,) for case in cases])
    )
    parsed = collect_sorted_rows(boxes_df, "bounding_box", "x_min", "x_max", "x_center")
    assert {row[0]: row[1:] for row in parsed} == cases
