"""Check monthly statistics, RFM scores and segment history against hand-computed results."""

from tests.builders import make_daily_df, daily_row, duration_values, session_setting
from tests.comparison import assert_rows_equal
from viewledger.functions.scores import RfmThresholds
from viewledger.operators import lifecycle, monthly, rfm, segments
from viewledger.schema import CATEGORIES


def active_day_rows(
    contract: str, month: str, days: range, seconds: int = 1
) -> list[tuple]:
    return [daily_row(contract, f"{month}-{day:02}", tv=seconds) for day in days]


def test_tied_categories_each_get_a_row_and_zero_counts_as_watched(spark):
    rows = [
        daily_row("tied", "2022-04-01", movie=5, child=0),
        *[daily_row("tied", "2022-04-02", tv=3)] * 2,
        daily_row("tied", "2022-04-30", movie=1),
        daily_row("negative", "2022-04-01", sport=-4),
        daily_row("nothing", "2022-05-01"),
    ]
    tied_values = (
        "2022-04",
        "tied",
        *duration_values(child=0, movie=6, tv=6),
        "Child-Movie-TV",
    )
    assert_rows_equal(
        monthly.compute_monthly_statistics(
            monthly.compute_monthly_totals(make_daily_df(spark, rows))
        ),
        [
            (*tied_values, "Movie"),
            (*tied_values, "TV"),
            ("2022-04", "negative", *duration_values(sport=-4), "Sport", "Sport"),
            *[
                ("2022-05", "nothing", *duration_values(), "", category)
                for category in CATEGORIES
            ],
        ],
    )


def test_rfm_scores_handle_months_of_different_lengths(spark):
    rows = [
        *active_day_rows("every day", "2022-05", range(1, 32), 60_000),
        *active_day_rows("leap", "2024-02", range(18, 24)) * 2,
        *active_day_rows("early", "2022-04", range(1, 2)),
        daily_row("blank", "2022-04-30"),
    ]
    scored_df = rfm.with_segment(monthly.contract_months(make_daily_df(spark, rows)))
    assert_rows_equal(
        rfm.format_rfm_table(scored_df),
        [
            (
                "2022-05",
                "every day",
                0,
                31,
                1_860_000,
                3,
                3,
                3,
                "3,3,3",
                "3.00",
                "High",
            ),
            ("2024-02", "leap", 6, 6, 12, 2, 2, 1, "2,2,1", "1.67", "Mid"),
            ("2022-04", "early", 29, 1, 1, 1, 1, 1, "1,1,1", "1.00", "Low"),
            ("2022-04", "blank", 0, 1, None, 3, 1, 1, "3,1,1", "1.67", "Mid"),
        ],
    )


def test_thresholds_are_configurable_and_empty_segments_are_listed_in_order(spark):
    months_df = monthly.contract_months(
        make_daily_df(spark, active_day_rows("A", "2022-04", range(1, 3), 10))
    )
    lenient_thresholds = RfmThresholds(active_days=(2, 1), viewing_seconds=(100, 20))
    counts_df = segments.segment_counts(rfm.with_segment(months_df, lenient_thresholds))
    assert counts_df.select("segment", "contracts").collect() == [
        ("Low", 0),
        ("Mid", 0),
        ("High", 1),
    ]


def test_month_without_rows_is_treated_as_inactive(spark):
    active_days = range(10, 29)
    daily_df = make_daily_df(
        spark,
        [
            *active_day_rows("A", "2021-12", active_days),
            *active_day_rows("A", "2022-02", active_days),
        ],
    )
    assert_rows_equal(
        lifecycle.compute_segment_migration(daily_df),
        [
            ("2022-01", "High", "Inactive", 1, 1.0),
            ("2022-02", "Inactive", "High", 1, 1.0),
        ],
    )
    assert_rows_equal(
        lifecycle.find_win_back_contracts(daily_df),
        [("2022-01", "A", "Inactive", 19, 0, "TV")],
    )
    assert_rows_equal(
        lifecycle.project_segment_sizes(daily_df, steps=2).filter(
            "expected_contracts > 0"
        ),
        [(0, "High", 1.0), (1, "Inactive", 1.0), (2, "High", 1.0)],
    )


def test_large_top_n_works_with_window_group_limit_disabled(spark):
    rows = [daily_row(f"C{i:04}", "2022-04-01", tv=i // 2) for i in range(1500)]
    with session_setting(spark, "spark.sql.optimizer.windowGroupLimitThreshold", "-1"):
        top_df = monthly.find_top_contracts(
            monthly.compute_monthly_totals(make_daily_df(spark, rows)), places=1201
        )
        ranked_rows = sorted(rows, key=lambda row: (-row[-1], row[0]))[:1201]
        assert_rows_equal(
            top_df.select("place", "contract"),
            list(enumerate((r[0] for r in ranked_rows), 1)),
        )
