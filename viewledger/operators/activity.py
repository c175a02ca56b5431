"""Contract activity metrics: latest rows, streaks, inactivity, rolling counts and cohorts.

A contract is active on any date for which it has a row, even one without durations. Rows are
reduced to distinct dates before being collected per contract, so a contract's data in any task
is bounded by the number of dates rather than by its row count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    floor,
    lag,
    lead,
    product,
    sort_array,
    trunc,
    try_divide,
)

from viewledger.functions.aggregates import exact_sum
from viewledger.functions.categories import favourite_category
from viewledger.functions.scores import DEFAULT_THRESHOLDS, RfmThresholds
from viewledger.operators.calendar import build_date_spine, latest_date
from viewledger.operators.daily import DAY_KEY
from viewledger.operators.rfm import with_segment
from viewledger.schema import DURATION_COLUMNS
from viewledger.workspace import bounded_tasks, materialize

_ACTIVE_WINDOWS = (1, 7, 30)
# Sorting one contract-day and its events takes about 350 bytes.
_DAYS_PER_TASK = 250_000


def get_latest_rows(daily: DataFrame) -> DataFrame:
    """Return all rows for each contract's latest date, including duplicates.

    Uses a semi join because, unlike a window partitioned by contract, it can split a skewed key.
    """
    latest_dates = daily.groupBy("contract").agg(F.max("log_date").alias("log_date"))
    return daily.join(latest_dates, list(DAY_KEY), "left_semi").selectExpr(
        "contract", "log_date AS last_date", *DURATION_COLUMNS
    )


def collect_active_dates(daily: DataFrame) -> DataFrame:
    """Collect each contract's sorted, distinct ``dates``. Supports batch and streaming input."""
    return daily.groupBy("contract").agg(
        sort_array(collect_set("log_date")).alias("dates")
    )


def _explode_with_adjacent_dates(contract_dates: DataFrame) -> DataFrame:
    return contract_dates.selectExpr(
        "*", "posexplode(dates) AS (place, log_date)"
    ).selectExpr(
        *DAY_KEY,
        "place + 1 AS ordinal",
        "size(dates) AS active_days",
        "datediff(log_date, get(dates, place - 1)) AS gap_days",
        "get(dates, place + 1) AS next_date",
    )


def numbered_days(daily: DataFrame) -> DataFrame:
    """Number each contract's active dates, adding their count and the gap since the prior one."""
    return _explode_with_adjacent_dates(collect_active_dates(daily)).drop("next_date")


def silences(contract_dates: DataFrame, days: int) -> DataFrame:
    """Return the active dates followed by at least ``days`` days of inactivity.

    Each contract's last active date is always included, even if its ``alert_date`` is in the future.
    """
    return (
        _explode_with_adjacent_dates(contract_dates)
        .selectExpr(
            "contract",
            "log_date AS last_active",
            f"date_add(log_date, {days}) AS alert_date",
            "next_date AS returned_on",
        )
        .filter("returned_on IS NULL OR returned_on > alert_date")
    )


def compute_streaks(daily: DataFrame) -> DataFrame:
    """Summarize each contract's streaks of consecutive active dates and its longest gap."""
    streaks = (
        numbered_days(daily)
        .groupBy("contract", date_sub("log_date", col("ordinal")))
        .agg(
            expr("int(count(*)) AS length"),
            F.min("log_date").alias("run_start"),
            F.max("log_date").alias("run_end"),
            expr("coalesce(max(gap_days) - 1, 0) AS break_before"),
        )
        .withColumn("is_current", col("run_end") == latest_date(daily))
    )
    return streaks.groupBy("contract").agg(
        expr("int(count(*)) AS streaks"),
        F.max("length").alias("longest_streak"),
        expr("min(struct(-length, run_start)).run_start AS longest_start"),
        expr("max(if(is_current, length, 0)) AS current_streak"),
        F.max("break_before").alias("longest_break"),
    )


def count_rolling_active_contracts(daily: DataFrame) -> DataFrame:
    """Compute exact distinct contract counts over trailing 1, 7 and 30 day windows for each day.

    On any given day, a contract is counted only through its most recent active date. Active
    dates are aggregated by how long they remain the most recent, and only those aggregates are
    exploded across dates, so contract rows are never multiplied by the window length.
    """
    max_window_days = max(_ACTIVE_WINDOWS)
    counts = materialize(
        _explode_with_adjacent_dates(collect_active_dates(daily))
        .groupBy(
            "log_date",
            expr(f"least(datediff(next_date, log_date), {max_window_days}) AS lasts"),
        )
        .agg(count("*").alias("contracts"))
        .selectExpr("*", "explode(sequence(0, lasts - 1)) AS age")
        .groupBy(expr("date_add(log_date, age) AS log_date"))
        .agg(
            *[
                expr(f"sum(if(age < {days}, contracts, 0)) AS active_{days}d")
                for days in _ACTIVE_WINDOWS
            ]
        )
    )
    return (
        build_date_spine(counts.filter("active_1d > 0"))
        .join(counts, "log_date", "left")
        .na.fill(0)
        .withColumn("stickiness", try_divide("active_1d", f"active_{max_window_days}d"))
    )


def cohort_retention(daily: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each contract's first active week."""
    active_counts = materialize(
        daily.groupBy("contract")
        .agg(collect_set(trunc("log_date", "week")).alias("weeks"))
        .withColumn("cohort_week", array_min("weeks"))
        .selectExpr("cohort_week", "explode(weeks) AS week")
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("contracts"))
    )
    cohort_weeks = (
        active_counts.filter("week = cohort_week")
        .withColumn("latest_week", active_counts.agg(F.max("week")).scalar())
        .selectExpr(
            "cohort_week",
            "contracts AS cohort_size",
            "explode(sequence(cohort_week, latest_week, INTERVAL 7 DAYS)) AS week",
        )
    )
    return (
        cohort_weeks.join(active_counts, ["cohort_week", "week"], "left")
        .selectExpr(
            "cohort_week",
            "int(datediff(week, cohort_week) div 7) AS week_offset",
            "cohort_size",
            "coalesce(contracts, 0) AS active_contracts",
        )
        .withColumn("retention", expr("active_contracts / cohort_size"))
    )


def survival(daily: DataFrame, inactivity_days: int = 15) -> DataFrame:
    """Estimate Kaplan-Meier survival per favourite category, by weeks since first activity.

    A contract lapses in its last active week, but this is detectable only after
    ``inactivity_days``. Observations are therefore right-censored to the weeks that ended at least
    that long before the latest date, since no lapse could have been detected yet in later weeks.
    """
    observed_days = datediff(latest_date(daily), "first_date") - inactivity_days + 1
    lifetime_counts = (
        daily.groupBy("contract")
        .agg(
            expr("int(datediff(max(log_date), min(log_date)) div 7) AS last_week"),
            F.min("log_date").alias("first_date"),
            *[exact_sum(column).alias(column) for column in DURATION_COLUMNS],
        )
        .withColumn("observed_weeks", floor(observed_days / 7).cast("int"))
        .filter("observed_weeks > 0")
        .withColumn("has_lapsed", expr("last_week < observed_weeks"))
        .withColumn("last_week", expr("least(last_week, observed_weeks - 1)"))
        .groupBy(favourite_category().alias("favourite"), "last_week")
        .agg(count("*").alias("contracts"), count_if("has_lapsed").alias("lapses"))
        .filter("favourite IS NOT NULL")
    )
    cumulative_window = Window.partitionBy("favourite").orderBy("week")
    return (
        lifetime_counts.selectExpr("*", "explode(sequence(0, last_week)) AS week")
        .groupBy("favourite", "week")
        .agg(
            F.sum("contracts").alias("at_risk"),
            expr("sum(if(week = last_week, lapses, 0)) AS lapsed"),
        )
        .withColumn(
            "survival", product(expr("1 - lapsed / at_risk")).over(cumulative_window)
        )
    )


def _find_segment_changes(
    daily: DataFrame, window_days: int, limits: RfmThresholds
) -> DataFrame:
    """Find the dates on which a contract's rolling segment changes; null means not counted.

    Scores change only when an active day enters or leaves the window, or when inactivity exceeds
    a recency threshold. The RFM metrics are running aggregates over these events.
    """
    recency_events_sql = "".join(
        f""", if(next_date <= date_add(log_date, {threshold + 1}), NULL,
                 date_add(log_date, {threshold + 1})), 0, NULL"""
        for threshold in limits.recency_days
    )
    events_sql = f"""stack({2 + len(limits.recency_days)},
        log_date, 1, seconds,
        date_add(log_date, {window_days}), -1, -seconds
        {recency_events_sql}) AS (as_of, day_change, seconds_change)"""
    contract_window = Window.partitionBy("contract")
    cumulative_window = contract_window.orderBy("as_of")
    rfm_metrics = (
        daily.groupBy(*DAY_KEY)
        .agg(exact_sum(*DURATION_COLUMNS).alias("seconds"))
        .withColumn(
            "next_date", lead("log_date").over(contract_window.orderBy("log_date"))
        )
        .selectExpr(*DAY_KEY, events_sql)
        .filter("as_of IS NOT NULL")
        .select(
            "contract",
            "as_of",
            datediff("as_of", F.max("log_date").over(cumulative_window)).alias(
                "recency"
            ),
            F.sum("day_change").over(cumulative_window).alias("frequency"),
            F.sum("seconds_change").over(cumulative_window).alias("monetary"),
        )
    )
    return (
        with_segment(rfm_metrics, limits)
        .selectExpr("contract", "as_of", "if(frequency > 0, segment, NULL) AS entered")
        .withColumn("exited", lag("entered").over(cumulative_window))
        .filter("entered IS DISTINCT FROM exited")
    )


def rolling_segment_counts(
    daily: DataFrame, window_days: int = 30, limits: RfmThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count contracts per segment for each day that has a full trailing window.

    Sizes are cumulative sums of segment changes, which needs about two rows per active day
    instead of one per day of the window. Each task sorts all such rows for its contracts, so the
    number of tasks scales with the input to keep task size bounded.
    """
    with bounded_tasks(daily, _DAYS_PER_TASK):
        changes = materialize(
            _find_segment_changes(daily, window_days, limits)
            .selectExpr(
                "as_of", "stack(2, entered, 1, exited, -1) AS (segment, change)"
            )
            .filter("segment IS NOT NULL")
            .groupBy("segment", "as_of")
            .agg(F.sum("change").alias("change"))
        )
    # The first change is the earliest date entering the window; the last is the latest date leaving.
    start_date = changes.agg(date_add(F.min("as_of"), window_days - 1)).scalar()
    end_date = changes.agg(date_sub(F.max("as_of"), window_days)).scalar()
    segment_window = Window.partitionBy("segment").orderBy("as_of")
    return (
        changes.withColumn("contracts", F.sum("change").over(segment_window))
        .withColumn("until", lead("as_of").over(segment_window))
        .filter("contracts > 0")
        .selectExpr(
            "explode(sequence(as_of, date_sub(until, 1))) AS as_of",
            "segment",
            "contracts",
        )
        .filter(col("as_of").between(start_date, end_date))
    )
