"""Boundary-value tests for column expressions."""

from datetime import date, datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col

from tests.builders import single_edit_variants, session_setting
from viewledger.functions.aggregates import count_distinct_small, safe_sum, exact_sum
from viewledger.functions.categories import display_name
from viewledger.functions.dates import parse_file_date, truncate_to_hour, shift_month
from viewledger.functions.missing import is_missing_text
from viewledger.functions.scores import DEFAULT_THRESHOLDS
from viewledger.sources.frames import create_small_df

LONG_RANGE = range(-(2**63), 2**63)


def evaluate(spark, field: str, values, expression: Column) -> dict:
    df = create_small_df(spark, [(value,) for value in values], field)
    return dict(df.select("*", expression).collect())


def test_is_missing_text(spark):
    missing = [None, "", "NULL", "None", "NaN", "nan", " NAN ", "xNULLx", "Nonesuch"]
    present = ["null", "none", " ", "nano", "\tnan", "0"]
    actual = evaluate(spark, "text string", missing + present, is_missing_text("text"))
    assert actual == dict.fromkeys(missing, True) | dict.fromkeys(present, False)


def test_is_missing_text_ignores_substrings_in_exact_match_mode(spark):
    expected = {"NULL": True, "None": True, None: True, "xNULLx": False}
    assert (
        evaluate(spark, "text string", expected, is_missing_text("text", True))
        == expected
    )


def test_parse_file_date_accepts_only_valid_dates_in_exact_format(spark):
    def expected_date(name: str) -> date | None:
        digits = name.removesuffix(".json")
        if (
            digits == name
            or len(digits) != 8
            or not (digits.isascii() and digits.isdigit())
        ):
            return None
        try:
            return date.fromisoformat(digits)
        except ValueError:
            return None

    alphabet = "0139 +-T.\n\t\u0663"
    single_edits = single_edit_variants("20240229.json", alphabet)
    names = {
        double_edit
        for single_edit in single_edits
        for double_edit in single_edit_variants(single_edit, alphabet)
    }
    names |= {"", "00000101.json", "99991231.json"}
    actual = evaluate(spark, "file_name string", names, parse_file_date())
    assert {
        name: day for name, day in actual.items() if day != expected_date(name)
    } == {}


def test_shift_month_crosses_year_boundary(spark):
    expected = {"2022-01": "2021-12", "2024-03": "2024-02"}
    assert (
        evaluate(spark, "month string", expected, shift_month("month", -1)) == expected
    )


def test_truncate_to_hour_preserves_hour_in_dst_gap(spark):
    expected = {datetime(2022, 3, 27, 2, 30): datetime(2022, 3, 27, 2)}
    with session_setting(spark, "spark.sql.session.timeZone", "Europe/Berlin"):
        assert (
            evaluate(spark, "seen timestamp_ntz", expected, truncate_to_hour("seen"))
            == expected
        )


@pytest.mark.parametrize(
    ("score", "field", "expected"),
    [
        ("r_score", "recency int", {0: 3, 5: 3, 6: 2, 14: 2, 15: 1, 30: 1}),
        ("f_score", "frequency int", {1: 1, 5: 1, 6: 2, 14: 2, 15: 3, 31: 3}),
        ("m_score", "monetary bigint", {None: 1, -1: 1, 777_599: 1, 777_600: 2}),
        ("m_score", "monetary bigint", {1_555_199: 2, 1_555_200: 3}),
    ],
)
def test_rfm_scores_change_at_thresholds(spark, score, field, expected):
    assert (
        evaluate(spark, field, expected, DEFAULT_THRESHOLDS.scores()[score]) == expected
    )


def test_display_names(spark):
    expected = {"Sport": "Thể Thao", "Error": "Error", None: None}
    assert evaluate(spark, "category string", expected, display_name()) == expected


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(LONG_RANGE[0], LONG_RANGE[-1]), min_size=1, max_size=6))
@example([LONG_RANGE[-1], LONG_RANGE[-1], LONG_RANGE[0], LONG_RANGE[0], 7])
@example([LONG_RANGE[-1], 1])
def test_sums_are_exact_and_never_overflow(spark, values):
    df = create_small_df(
        spark, [(value,) for value in [None, *values]], "seconds bigint"
    )
    exact_total, safe_total = df.agg(exact_sum("seconds"), safe_sum("seconds")).first()
    assert exact_total == sum(values)
    assert safe_total == (sum(values) if sum(values) in LONG_RANGE else None)


@pytest.mark.parametrize(
    ("values", "distinct"), [([0, 63, 31, 32, 63, None], 4), ([None], 0)]
)
def test_count_distinct_small(spark, values, distinct):
    df = create_small_df(spark, [(value,) for value in values], "number int")
    assert df.agg(count_distinct_small(col("number"))).first()[0] == distinct
