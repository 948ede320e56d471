"""Edge-case tests for column expressions."""

import math

import pytest
from pyspark.sql import functions as F

from targetrank.functions import lists, text
from targetrank.functions.formulas import clip, round_half_up
from targetrank.schemas import constant_table


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against (input, expected) pairs."""

    def assert_cases(column_fn, cases, data_type="string"):
        df = constant_table(spark, [[value] for value, _ in cases], f"x {data_type}")
        actual = [row[0] for row in df.select(column_fn(F.col("x"))).collect()]
        assert actual == [expected for _, expected in cases]

    return assert_cases


def test_trim_removes_only_unicode_whitespace(check):
    assert len(text.WHITE_SPACE) == 25
    check(
        text.trim,
        [
            (f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}", "a b"),
            ("\N{ZERO WIDTH SPACE}a", "\N{ZERO WIDTH SPACE}a"),
            (None, None),
        ],
    )


def test_to_number_parses_only_finite_decimals(check):
    valid_cases = [
        ("7", 7.0),
        (" -0.5\xa0", -0.5),
        ("2E1", 20.0),
        (".5", 0.5),
        ("+5.", 5.0),
    ]
    invalid_inputs = [
        "NA",
        "NaN",
        "inf",
        "1,5",
        "1d",
        "0x1p3",
        "1e999",
        "",
        ".",
        "1 2",
        '"3"',
        "٣",
        None,
    ]
    check(text.to_number, valid_cases + [(value, None) for value in invalid_inputs])


def test_to_integer_accepts_at_most_eighteen_digits(check):
    check(
        text.to_integer,
        [("+12\t", 12), ("9" * 18, 10**18 - 1), ("1" * 19, None), ("1.0", None)],
    )


def test_each_bullet_is_stripped_once_and_in_order(check):
    check(
        text.strip_bullets,
        [(" • - * a ", "a"), ("*-a", "-a"), ("--a", "-a"), ("•", "")],
    )


def test_shorten_truncates_at_word_boundaries(check):
    cases = [
        ("ab  c\nde", "ab c de"),
        ("abc def g", "abc def…"),
        ("abc defg h", "abc…"),
        ("x" * 9, "…"),
    ]
    check(lambda x: text.shorten(x, 8), [*cases, (None, "")])


def test_serial_ids_are_zero_padded_without_truncation(check):
    check(
        lambda x: text.format_serial_id("CUR_", x, 3),
        [(7, "CUR_007"), (12345, "CUR_12345")],
        "bigint",
    )


def test_two_decimals_uses_decimal_half_up_rounding(check):
    cases = [
        (0.125, "0.13"),
        (1.005, "1.01"),
        (0.0, "0.00"),
        (1e-9, "0.00"),
        (12345.0, "12345.00"),
    ]
    check(text.two_decimals, cases, "double")


def test_json_list_parses_only_valid_arrays(check):
    invalid_inputs = [
        '["cut',
        '["a"] x',
        "['a']",
        '{"a": 1}',
        '"a"',
        '["a"]]',
        "[NaN]",
        "",
        None,
    ]
    check(
        lists.json_list,
        [(' ["a", "b"] ', ["a", "b"])] + [(value, []) for value in invalid_inputs],
    )


def test_distinct_ignoring_case_keeps_first_occurrences_in_order(check):
    check(
        lists.distinct_ignoring_case,
        [(["b", "A", "B", "a", "c"], ["b", "A", "c"]), ([], [])],
        "array<string>",
    )


def test_clip_preserves_null(check):
    check(
        lambda _: F.expr(clip("x")),
        [(-1.0, 0.0), (0.3, 0.3), (2.0, 1.0), (None, None)],
        "double",
    )


def test_round_half_up_matches_spark_round(spark):
    df = spark.range(-20_000, 20_000).selectExpr(
        "explode(array(id / 2e4, id / 7e3, id * 1.00005e7)) AS x"
    )
    assert df.filter(f"NOT {round_half_up('x', 4)} <=> round(x, 4)").isEmpty()
