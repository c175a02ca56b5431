"""Contract activity queries: latest activity, streaks, rolling counts and cohorts."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators import activity
from viewledger.queries import shared_sql as sql
from viewledger.sources import dataset

_CALENDAR = sql.date_spine_sql("daily_usage")


def latest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's last active date and its category durations on that date."""
    return activity.get_latest_rows(dataset.daily_usage(spark, data_dir))


LATEST_ACTIVITY_SQL = f"""
SELECT contract, log_date AS last_date, {sql.DURATION_COLUMNS} FROM daily_usage
QUALIFY dense_rank() OVER (PARTITION BY contract ORDER BY log_date DESC) = 1"""


def active_day_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each contract's active days, adding their count and the gap since the previous one."""
    return activity.numbered_days(dataset.daily_usage(spark, data_dir))


ACTIVE_DAY_ORDINAL_SQL = """
SELECT contract, log_date, (row_number() OVER history)::INT AS ordinal,
    (count(*) OVER (PARTITION BY contract))::INT AS active_days,
    (log_date - lag(log_date) OVER history)::INT AS gap_days
FROM (SELECT DISTINCT contract, log_date FROM daily_usage)
WINDOW history AS (PARTITION BY contract ORDER BY log_date)"""


def viewing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each contract's streaks of consecutive viewing days and its longest gap."""
    return activity.compute_streaks(dataset.daily_usage(spark, data_dir))


VIEWING_STREAKS_SQL = f"""
WITH numbered AS ({ACTIVE_DAY_ORDINAL_SQL}),
runs AS (
    SELECT contract, count(*)::INT AS length, min(log_date) AS first_day, max(log_date) AS last_day
    FROM numbered GROUP BY contract, log_date - ordinal),
spaced AS (
    SELECT *, first_day - lag(last_day) OVER (PARTITION BY contract ORDER BY first_day) - 1 AS pause
    FROM runs)
SELECT contract, count(*)::INT AS streaks, max(length) AS longest_streak,
    first(first_day ORDER BY length DESC, first_day) AS longest_start,
    coalesce(max(length) FILTER (last_day = (SELECT max(log_date) FROM daily_usage)), 0)
        AS current_streak,
    coalesce(max(pause), 0)::INT AS longest_break
FROM spaced GROUP BY contract"""


def active_contracts_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active contract counts over rolling 1-, 7- and 30-day windows."""
    return activity.count_rolling_active_contracts(dataset.daily_usage(spark, data_dir))


ACTIVE_CONTRACTS_ROLLING_SQL = f"""
SELECT today.log_date,
    count(DISTINCT contract) FILTER (seen.log_date = today.log_date) AS active_1d,
    count(DISTINCT contract) FILTER (seen.log_date > today.log_date - 7) AS active_7d,
    count(DISTINCT contract) AS active_30d, active_1d / nullif(active_30d, 0) AS stickiness
FROM {_CALENDAR} today
LEFT JOIN daily_usage seen ON seen.log_date BETWEEN today.log_date - 29 AND today.log_date
GROUP BY today.log_date"""


def rolling_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contracts per RFM segment and day, scored over a trailing 30-day window."""
    return activity.rolling_segment_counts(dataset.daily_usage(spark, data_dir))


ROLLING_SEGMENT_COUNTS_SQL = f"""
WITH measures AS (
    SELECT today.log_date AS as_of, contract, today.log_date - max(seen.log_date) AS recency,
        count(DISTINCT seen.log_date) AS frequency, sum({sql.ROW_SECONDS}) AS monetary
    FROM {_CALENDAR} today
    JOIN daily_usage seen ON seen.log_date BETWEEN today.log_date - 29 AND today.log_date
    WHERE today.log_date >= (SELECT min(log_date) + 29 FROM daily_usage)
    GROUP BY today.log_date, contract)
SELECT as_of, segment, count(*) AS contracts FROM {sql.rfm_scores_sql("measures")} GROUP BY ALL"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-by-week retention for each weekly cohort of contracts."""
    return activity.cohort_retention(dataset.daily_usage(spark, data_dir))


COHORT_RETENTION_SQL = """
WITH active AS (
    SELECT *, min(monday) OVER (PARTITION BY contract) AS cohort_week
    FROM (SELECT DISTINCT contract, date_trunc('week', log_date)::DATE AS monday FROM daily_usage)),
grid AS (
    SELECT cohort_week, count(DISTINCT contract) AS cohort_size,
        unnest(generate_series(0, ((SELECT max(monday) FROM active) - cohort_week) // 7))::INT
            AS week_offset
    FROM active GROUP BY cohort_week)
SELECT grid.cohort_week, week_offset, cohort_size, count(contract) AS active_contracts,
    count(contract) / cohort_size AS retention
FROM grid LEFT JOIN active
    ON active.cohort_week = grid.cohort_week AND monday = grid.cohort_week + 7 * week_offset
GROUP BY grid.cohort_week, week_offset, cohort_size"""


def contract_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly Kaplan-Meier survival curves of contract activity by favourite category."""
    return activity.survival(dataset.daily_usage(spark, data_dir))


CONTRACT_SURVIVAL_SQL = f"""
WITH watched AS (
    SELECT contract, category, sum(total_duration) AS amount
    FROM {sql.unpivot_sql("daily_usage", "contract")} WHERE total_duration IS NOT NULL GROUP BY ALL),
favourites AS (
    SELECT contract, first(category ORDER BY amount DESC, category) AS favourite
    FROM watched GROUP BY ALL),
lives AS (
    SELECT contract, (max(log_date) - min(log_date)) // 7 AS last_week,
        min(log_date) AS first_date
    FROM daily_usage GROUP BY contract),
observed AS (
    SELECT * FROM (SELECT *, unnest(generate_series(0, last_week))::INT AS week FROM lives)
    WHERE first_date + 7 * week + 6 + 15 <= (SELECT max(log_date) FROM daily_usage)),
counted AS (
    SELECT favourite, week, count(*) AS at_risk, count(*) FILTER (week = last_week) AS lapsed
    FROM observed JOIN favourites USING (contract) GROUP BY ALL)
SELECT *, product(1 - lapsed / at_risk) OVER (PARTITION BY favourite ORDER BY week) AS survival
FROM counted"""
