"""Tests for named queries on small synthetic datasets with hand-computed expected values."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from tests.builders import LOADED_AT, daily_row, log_record
from tests.odd_data import write_tables
from viewledger import schema
from viewledger.queries.catalog import get_all_queries

APRIL = "2022-04"


def april_date(day: int) -> date:
    """Return the date for a day number, where day 1 is Friday, 1 April 2022."""
    return date(2022, 3, 31) + timedelta(day)


def april_rows(
    contract: str, *days: int, loaded_at: datetime = LOADED_AT, **durations: int
) -> list:
    return [
        (*daily_row(contract, str(april_date(day)), **durations), loaded_at)
        for day in days
    ]


def device_record(device: str | None, *args) -> tuple:
    row = log_record(*args)
    return *row[:5], device, row[6]


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a query assertion helper."""

    def count_rounded_rows(rows) -> Counter:
        return Counter(
            tuple(round(v, 9) if type(v) is float else v for v in row) for row in rows
        )

    def write_inputs(**tables: list[tuple]):
        data_dir = write_tables(
            tmp_path,
            {"app_categories": [*schema.DEFAULT_APP_CATEGORIES.items()], **tables},
        )

        def expect(
            query_name: str,
            expected: list[tuple],
            where: str = "true",
            columns: str = "*",
        ):
            result_df = (
                get_all_queries()[query_name](spark, data_dir)
                .filter(where)
                .select(columns.split())
            )
            assert count_rounded_rows(result_df.collect()) == count_rounded_rows(
                expected
            ), query_name

        return expect

    return write_inputs


def test_quality_queries_report_records_dropped_by_load(given):
    expect = given(
        viewing_log=[
            log_record("A", "VOD", 86_400),
            device_record("b1", "B", "VOD", 86_400),
            device_record("b2", "B", "FIMS", 1),
            device_record(None, "C", "SPORT", -1),
            device_record("b3", "D", "CHILD", 90_000),
            device_record("b3", "D", "CHILD", -90_000),
            device_record("b3", "D", "RELAX", 7),
            *[log_record("A", " vod", 4)] * 2,
            log_record("A", "GAME", -3, "notes.txt"),
            log_record("B", "GAME", 5),
            log_record("NULL", "GAME", 100),
            log_record("A", "VOD", None),
        ]
    )
    expect("unmapped_apps", [(" vod", 2, 1, 8, "Movie"), ("GAME", 2, 2, 2, None)])
    expect(
        "daily_outlier_sums",
        [
            ("B", april_date(1), "Movie", 86_401, 2, 2, 86_400, "over_day"),
            ("C", april_date(1), "Sport", -1, 1, 0, -1, "negative"),
        ],
    )
    expect(
        "load_funnel_audit",
        [
            ("20220401.json", 12, 0, 2, 3, 3, 4, 86_407),
            ("notes.txt", 1, 1, 0, 0, 0, 0, 0),
        ],
    )
    expect("faulty_devices", [("b3", 3, 2, april_date(1), 2 / 3)])


def test_shared_contracts_require_dropped_totals_on_multi_device_days(given):
    def make_records(
        contract: str, num_devices: int, seconds: int, file_name: str = "20220401.json"
    ) -> list:
        return [
            device_record(f"b{n}", contract, "VOD", seconds, file_name)
            for n in range(num_devices)
        ]

    pub_records = make_records("pub", 4, 30_000) + make_records(
        "pub", 1, 90_000, "20220402.json"
    )
    expect = given(
        viewing_log=pub_records
        + make_records("modest", 5, 10)
        + make_records("family", 3, 30_000)
    )
    expect("shared_contracts", [("pub", 2, 1, 4, 5, 1, 120_000)])


def test_arrival_queries_handle_late_and_duplicate_records(given):
    expect = given(
        viewing_log=[
            log_record("A", "VOD", 10, received_at="2022-04-01 23:59:59", record_id=1),
            log_record("A", "VOD", 7, received_at="2022-04-03 00:00", record_id=1),
            log_record(
                "B", "KPLUS", 50_000, received_at="2022-04-01 23:00", record_id=2
            ),
            log_record("B", "KPLUS", 50_000, received_at=None, record_id=2),
            log_record("A", "GAME", 2, received_at="2022-04-01 23:10", record_id=3),
            log_record("A", "GAME", None, received_at="2022-04-01 23:20", record_id=4),
        ]
    )
    delays = [
        (april_date(1), 0, 2, 0.5),
        (april_date(1), 2, 1, 0.75),
        (april_date(1), None, 1, 1.0),
    ]
    expect("record_arrival_delays", delays)
    expect("resend_inflation", [(april_date(1), 17, 50_007, -49_990)])
    category_metrics = [
        ("Movie", 1, 10),
        ("TV", 1, 50_000),
        ("Error", 1, 2),
        ("Missing", 1, 0),
    ]
    hourly_rows = [(datetime(2022, 4, 1, 23), *metrics) for metrics in category_metrics]
    expect(
        "stream_hourly_category_load",
        [*hourly_rows, (datetime(2022, 4, 3), "Movie", 1, 7)],
    )


def test_taste_queries_handle_ties_zeros_and_null_durations(given):
    expect = given(
        daily_usage=april_rows("A", 1, movie=6, tv=3)
        + april_rows("A", 2, tv=3)
        + april_rows("B", 1, tv=6)
        + april_rows("B", 31, sport=0)
        + april_rows("C", 1)
    )
    zero_filled = [
        (APRIL, "A", 0, 6, 0, 0, 6, "Movie-TV", name) for name in ("Movie", "TV")
    ]
    expect("zero_filled_monthly", zero_filled, where="contract = 'A'")
    totals = zip(schema.CATEGORIES, [None, None, None, 0, 6])
    unpivoted = [("B", f"{category}_Duration", total) for category, total in totals]
    expect("unpivot_category_totals", unpivoted, where="contract = 'B'")
    expect("contract_taste", [("A", "Movie-TV", 2), ("B", "Sport-TV", 2), ("C", "", 0)])
    most_watched = [("A", "Movie", 6, 2), ("A", "TV", 6, 2), ("B", "TV", 6, 1)]
    expect(
        "most_watched_category",
        most_watched + [("C", name, None, 5) for name in schema.CATEGORIES],
    )
    taste_ranks = [(APRIL, 1, "", 5), (APRIL, 2, "Movie-TV", 2), (APRIL, 3, "TV", 1)]
    expect("taste_top5", [*taste_ranks, ("2022-05", 1, "Sport", 1)])
    counts = [
        ("TV", 3, 1),
        ("Movie", 2, 2),
        ("Child", 1, 3),
        ("Relax", 1, 4),
        ("Sport", 1, 5),
    ]
    expect(
        "most_watch_counts",
        [*((APRIL, *row) for row in counts), ("2022-05", "Sport", 1, 1)],
    )
    top_contracts = [
        (APRIL, "Movie", 1, "A", 6),
        (APRIL, "TV", 1, "A", 6),
        (APRIL, "TV", 2, "B", 6),
    ]
    expect(
        "top_contracts_per_category", [*top_contracts, ("2022-05", "Sport", 1, "B", 0)]
    )
    expect("taste_changes", [("2022-05", "B", "TV", "Sport", "Sport", "TV")])
    rules = [("Movie", "TV", 1, 0.25, 1.0, 2.0), ("TV", "Movie", 1, 0.25, 0.5, 2.0)]
    expect("taste_association_rules", rules)
    weekday_metrics = [
        ("Fri", 15, 2, 7.5),
        ("Sat", 3, 1, 3.0),
        ("Sun", 0, 1, 0.0),
        ("ALL", 18, 2, 9.0),
    ]
    subtotals = [
        ("ALL", weekday, "ALL", *metrics) for weekday, *metrics in weekday_metrics
    ]
    expect(
        "category_time_rollup", subtotals, where="month = 'ALL' AND category = 'ALL'"
    )


def test_segments_at_rfm_threshold_boundaries(given):
    expect = given(
        daily_usage=april_rows("333", *range(11, 26), tv=103_680)
        + april_rows("222", *range(11, 17), movie=64_800, tv=64_800)
        + april_rows("221", *range(19, 25), tv=129_599)
        + april_rows("111", *range(11, 16))
        + april_rows("gone", -5),
        churn_labels=[
            ("333", False),
            ("222", True),
            ("221", None),
            ("gone", True),
            ("new", True),
        ],
    )
    april_filter = f"month = '{APRIL}'"
    score_means = [
        ("High", 2.5, 2.5, 2.5),
        ("Mid", 2.0, 2.0, 1.0),
        ("Low", 1.0, 1.0, 1.0),
    ]
    expect(
        "segment_score_means",
        [(APRIL, *row) for row in score_means],
        where=april_filter,
    )
    rfm_cells = [
        (APRIL, "3,3,3", "High", 1, 0.25, 1_555_200),
        (APRIL, "2,2,2", "High", 1, 0.25, 777_600),
        (APRIL, "2,2,1", "Mid", 1, 0.25, 777_594),
        (APRIL, "1,1,1", "Low", 1, 0.25, 0),
    ]
    expect("rfm_cell_summary", rfm_cells, where=april_filter)
    category_mix = [
        (APRIL, "High", "Movie", 1, 1, 388_800, 1 / 6),
        (APRIL, "Mid", "Movie", 0, 0, 0, 0.0),
        (APRIL, "Low", "Movie", 0, 0, 0, None),
    ]
    expect(
        "segment_category_mix",
        category_mix,
        where=f"{april_filter} AND category = 'Movie'",
    )
    expect("segment_churn_rates", [("High", 2, 1, 0.5), ("Inactive", 1, 1, 1.0)])


def test_activity_queries_handle_duplicates_gaps_and_tied_streaks(given):
    expect = given(
        daily_usage=april_rows("A", 1, 2, 2, 11, 12)
        + april_rows("B", 3)
        + april_rows("C", 4)
    )
    ordinals = [(1, 1, None), (2, 2, 1), (11, 3, 9), (12, 4, 1)]
    ordinal_rows = [
        ("A", april_date(day), ordinal, 4, gap) for day, ordinal, gap in ordinals
    ]
    expect("active_day_ordinal", ordinal_rows, where="contract = 'A'")
    single_day_streaks = [
        ("B", 1, 1, april_date(3), 0, 0),
        ("C", 1, 1, april_date(4), 0, 0),
    ]
    expect("viewing_streaks", [("A", 2, 2, april_date(1), 2, 8), *single_day_streaks])
    active_counts = [(8, 0, 3), (9, 0, 2), (10, 0, 1), (11, 1, 1), (12, 1, 1)]
    rolling_rows = [
        (april_date(day), daily, weekly, 3, daily / 3)
        for day, daily, weekly in active_counts
    ]
    expect("active_contracts_rolling", rolling_rows, where="day(log_date) >= 8")
    first_cohort = [
        (april_date(-3), 0, 2, 2, 1.0),
        (april_date(-3), 1, 2, 0, 0.0),
        (april_date(-3), 2, 2, 1, 0.5),
    ]
    expect(
        "cohort_retention",
        [*first_cohort, (april_date(4), 0, 1, 1, 1.0), (april_date(4), 1, 1, 0, 0.0)],
    )


def test_rolling_segment_downgrades_as_window_advances(given):
    # A scores 2,3,1 until the window has under 15 active days, then 2,2,1, and 1,2,1 after 14 inactive days.
    expect = given(
        daily_usage=april_rows("A", 2, *range(5, 19))
        + april_rows("B", 1)
        + april_rows("C", 33)
    )
    daily_segments = [
        (30, "High"),
        (30, "Low"),
        (31, "High"),
        (32, "Mid"),
        (33, "Low"),
        (33, "Mid"),
    ]
    expect(
        "rolling_segment_counts",
        [(april_date(day), segment, 1) for day, segment in daily_segments],
    )


def test_survival_curve_keeps_constant_hazard_rate_through_last_reported_week(given):
    last_weeks = [0] * 16 + [1] * 8 + [2] * 4 + [3] * 2 + [4, 5]
    histories = [
        april_rows(f"C{n}", *range(1, 7 * last_week + 2, 7), tv=1)
        for n, last_week in enumerate(last_weeks)
    ]
    expect = given(daily_usage=sum(histories, april_rows("too new", 20, tv=1)))
    survival_curve = [
        ("TV", 0, 32, 16, 0.5),
        ("TV", 1, 16, 8, 0.25),
        ("TV", 2, 8, 4, 0.125),
    ]
    expect("contract_survival", survival_curve)


def test_month_closes_48_hours_after_start_of_last_day(given):
    cutoff = datetime(2022, 5, 2)
    before_cutoff = cutoff - timedelta(microseconds=1)
    on_time_rows = [
        row
        for contract in ("moved", "same")
        for row in april_rows(contract, 1, loaded_at=before_cutoff)
    ]
    late_rows = (
        april_rows("moved", 1, 30, 30, loaded_at=cutoff, tv=5)
        + april_rows("same", 2)
        + april_rows("new", 1)
    )
    restatements = [
        (APRIL, "moved", "Low", "Mid", 3, 1, 15),
        (APRIL, "new", "Inactive", "Low", 1, 1, 0),
    ]
    given(daily_usage=on_time_rows + late_rows)("month_close_restatement", restatements)


def test_uplift_uses_30_day_windows_before_and_after_first_message(given):
    arms = {"A": False, "B": False, "C": True, "D": True, "both": True}
    repeat_assignments = [
        ("A", april_date(9), False),
        ("both", april_date(1), False),
        ("B", None, True),
    ]
    assignments = [
        (contract, april_date(1), arm) for contract, arm in arms.items()
    ] + repeat_assignments
    expect = given(
        campaigns=[
            (contract, "spring", sent_on, arm) for contract, sent_on, arm in assignments
        ],
        daily_usage=april_rows("A", -30, -29, 1, 2, 31, 32, tv=4)
        + april_rows("C", 5, tv=6),
        churn_labels=[("A", False), ("B", True), ("C", True), ("D", None)],
    )
    seconds = (4.0, 3.0, 1.0, 5.0)
    change = (2.0, 3.0, -1.0, 13**0.5)
    churn = (0.5, 1.0, -0.5, None)
    expect("campaign_uplift", [("spring", 2, 2, 1, 0, *seconds, *change, *churn)])


def test_queries_tolerate_bigint_overflow_in_intermediate_sums(given):
    overflow_rows = april_rows("A", 1, 1, 1, tv=2**62) + april_rows(
        "A", 29, 29, movie=2**62
    )
    expect = given(daily_usage=overflow_rows + april_rows("A", 31, tv=1))
    april_filter = f"month = '{APRIL}'"
    expect("contract_taste", [("A", "Movie-TV", 2)])
    expect("taste_association_rules", [("Movie",), ("TV",)], columns="consequent")
    expect("taste_changes", [("Movie",)], columns="lost")
    expect("taste_top5", [(APRIL, 1, "Movie-TV", 1)], where=april_filter)
    expect("most_watch_counts", [(APRIL, "TV", 1, 1)], where=april_filter)
    expect(
        "segment_counts",
        [(APRIL, "High", 3, 1)],
        where=f"{april_filter} AND contracts > 0",
    )
    expect("segment_migration", [("2022-05", "High", "Low", 1, 1.0)])
    expect(
        "rolling_segment_counts",
        [(april_date(30), "High", 1), (april_date(31), "High", 1)],
    )
    expect("category_recommendation", [("A", 3)], columns="contract candidates")
    expect("churn_risk_model", [("A",)], columns="contract")


def test_lookalike_contracts_tolerates_bigint_overflow(given):
    expect = given(
        daily_usage=april_rows("A", 29, 29, 29, tv=2**62) + april_rows("B", 1, tv=1)
    )
    expect(
        "lookalike_contracts", [("B", "A", 0.0)], columns="contract lookalike distance"
    )
