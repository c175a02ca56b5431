"""Tests for aggregating log records into daily totals."""

from tests.builders import daily_row, make_log_df, log_record
from tests.comparison import assert_rows_equal, to_multiset
from viewledger.operators import cleaning
from viewledger.operators.daily import DAY_KEY, build_daily_long, build_daily_wide
from viewledger.operators.reshape import to_long
from viewledger.queries import inputs
from viewledger.schema import CATEGORIES
from viewledger.sources import dataset


def test_duration_limits_apply_to_totals_and_are_inclusive(spark, apps):
    durations = {
        "zero": [0],
        "whole day": [86_000, 400],
        "corrected": [90_000, -5000],
        "cancelled out": [2**63 - 1, 2**63 - 1, 2 - 2**63, 2 - 2**63],
        "too long": [50_000, 36_401],
        "negative": [-1],
        "overflowing": [2**63 - 1, 2**63 - 1, 2],
    }
    log_df = make_log_df(
        spark,
        [
            log_record(contract, "VOD", seconds)
            for contract in durations
            for seconds in durations[contract]
        ],
    )
    assert_rows_equal(
        build_daily_long(cleaning.filter_usable_records(log_df, apps)).select(
            "contract", "total_duration"
        ),
        [
            ("zero", 0),
            ("whole day", 86_400),
            ("corrected", 85_000),
            ("cancelled out", 2),
        ],
    )


def test_dropping_out_of_range_total_keeps_other_categories(spark, apps):
    records = [
        *[
            log_record("A", "KPLUS", 50_000),
            log_record("A", "CHANNEL", 50_000),
            log_record("A", "CHILD", 0),
        ],
        log_record("B", "SPORT", 86_401),
    ]
    usable_df = cleaning.filter_usable_records(make_log_df(spark, records), apps)
    assert_rows_equal(
        build_daily_wide(usable_df), [daily_row("A", "2022-04-01", child=0)]
    )
    assert_rows_equal(
        build_daily_wide(usable_df, limits=(1, 90_000)),
        [daily_row("B", "2022-04-01", sport=86_401)],
    )


def test_default_categories_match_lookup_table(spark, apps, data_dirs):
    assert to_multiset(apps) == to_multiset(
        dataset.app_categories(spark, data_dirs["sample"])
    )


def test_complete_and_incomplete_filters_are_complementary(spark, data_dirs):
    log_df = dataset.viewing_log(spark, data_dirs["odd"])
    incomplete_df = cleaning.filter_incomplete_records(log_df).select(log_df.columns)
    assert to_multiset(cleaning.filter_complete_records(log_df)) == to_multiset(
        log_df.exceptAll(incomplete_df)
    )


def test_wide_and_long_formats_match_under_pivot_and_unpivot(spark, data_dirs):
    records_df = inputs.load_usable_records(spark, data_dirs["odd"])
    long_df = build_daily_long(records_df)
    wide_df = build_daily_wide(records_df)
    pivoted_df = (
        long_df.groupBy(*DAY_KEY)
        .pivot("category", list(CATEGORIES))
        .sum("total_duration")
    )
    assert to_multiset(wide_df) == to_multiset(pivoted_df)
    assert to_multiset(to_long(wide_df, DAY_KEY).na.drop()) == to_multiset(long_df)


def test_single_pass_matches_union_of_date_ranges(spark, data_dirs):
    records_df = inputs.load_usable_records(spark, data_dirs["odd"])
    early_df, late_df = (
        build_daily_wide(records_df.filter(f"log_date {op} '2024-02-29'"))
        for op in ("<", ">=")
    )
    assert to_multiset(build_daily_wide(records_df)) == to_multiset(
        early_df.unionByName(late_df)
    )
