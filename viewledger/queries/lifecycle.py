"""Contract lifecycle queries: month-over-month segment transitions, churn and campaign uplift."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators import campaigns, lifecycle, restatement
from viewledger.plans import analysis, maintenance
from viewledger.queries import inputs
from viewledger.queries import shared_sql as sql
from viewledger.sources import dataset

# One row per contract and month in the table's date range, with the current and previous state.
_STATES = f"""{sql.SEGMENT_CTES},
all_months AS (SELECT list(DISTINCT {sql.MONTH}) AS labels FROM {sql.date_spine_sql("daily_usage")}),
grid AS (
    SELECT contract, min(month) AS first_month, unnest((SELECT labels FROM all_months)) AS month
    FROM segments GROUP BY contract),
states AS (
    SELECT contract, month, first_month, monetary, coalesce(segment, 'Inactive') AS state,
        lag(state) OVER history AS previous_state, lag(month) OVER history AS previous_month,
        lag(monetary) OVER history AS previous_monetary
    FROM grid LEFT JOIN segments USING (contract, month)
    WINDOW history AS (PARTITION BY contract ORDER BY month))"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month segment transitions, including those to and from Inactive."""
    return lifecycle.compute_segment_migration(dataset.daily_usage(spark, data_dir))


SEGMENT_MIGRATION_SQL = f"""
WITH {_STATES}
SELECT month, previous_state AS from_segment, state AS to_segment, count(*) AS contracts,
    count(*) / sum(count(*)) OVER (PARTITION BY month, previous_state) AS share
FROM states WHERE previous_state IS NOT NULL AND (previous_state, state) != ('Inactive', 'Inactive')
GROUP BY month, previous_state, state"""


def segment_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project segment sizes twelve months ahead, assuming historical transition rates hold."""
    return lifecycle.project_segment_sizes(dataset.daily_usage(spark, data_dir))


SEGMENT_PROJECTION_SQL = f"""
WITH RECURSIVE {_STATES},
known AS (
    SELECT unnest(['Low', 'Mid', 'High', 'Inactive']) AS state WHERE EXISTS (FROM daily_usage)),
observed AS (
    SELECT previous_state AS origin, state AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY previous_state) AS rate
    FROM states WHERE month > first_month GROUP BY previous_state, state),
rates AS (
    SELECT * FROM observed
    UNION ALL SELECT state, state, if(state IN (SELECT origin FROM observed), 0, 1) FROM known),
steps(step, segment, expected_contracts) AS (
    SELECT 0, state, (count(*) FILTER (month = (SELECT max(month) FROM states)))::DOUBLE
    FROM known LEFT JOIN states USING (state) GROUP BY state
    UNION ALL
    SELECT step + 1, target, sum(expected_contracts * rate)
    FROM steps JOIN rates ON segment = origin WHERE step < 12 GROUP BY step, target)
SELECT * FROM steps"""


def win_back_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts that moved from High to Low or Inactive, with their prior top category."""
    return lifecycle.find_win_back_contracts(dataset.daily_usage(spark, data_dir))


WIN_BACK_LIST_SQL = f"""
WITH {_STATES}, {sql.STATISTICS_CTES},
favourites AS (
    SELECT month AS previous_month, contract,
        first(category ORDER BY total_duration DESC, category) AS favourite
    FROM long_totals WHERE total_duration IS NOT NULL GROUP BY ALL)
SELECT month, contract, state AS segment, coalesce(previous_monetary, 0) AS previous_seconds,
    coalesce(monetary, 0) AS current_seconds, favourite
FROM states LEFT JOIN favourites USING (previous_month, contract)
WHERE previous_state = 'High' AND state IN ('Low', 'Inactive')"""


def segment_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each contract's segment history (SCD Type 2) by merging one month at a time."""
    history_table = inputs.create_warehouse(spark).segment_history
    maintenance.merge_segment_months(inputs.segments(spark, data_dir), history_table)
    return history_table.read(spark)


SEGMENT_HISTORY_MERGE_SQL = f"""
WITH {sql.SEGMENT_CTES},
runs AS (
    SELECT *, left(month, 4)::INT * 12 + right(month, 2)::INT
        - row_number() OVER (PARTITION BY contract, segment ORDER BY month) AS run
    FROM segments)
SELECT contract, min(month) AS from_month, max(month) AS to_month, segment, count(*)::INT AS months,
    max(month) = (SELECT max(month) FROM segments) AS is_current
FROM runs GROUP BY contract, segment, run"""


def contract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one profile per contract: activity, viewing time, taste and segment history."""
    profiles_table = inputs.create_warehouse(spark).profiles
    analysis.publish_profiles(
        spark, dataset.daily_usage_table(data_dir), profiles_table
    )
    return profiles_table.read(spark)


CONTRACT_PROFILE_SQL = f"""
WITH {sql.SEGMENT_CTES},
lifetime AS (
    SELECT contract, min(log_date) AS first_date, max(log_date) AS last_date,
        count(DISTINCT log_date)::INT AS active_days,
        coalesce(sum({sql.ROW_SECONDS}), 0)::BIGINT AS total_seconds, {sql.DURATION_SUMS}
    FROM daily_usage GROUP BY contract),
paths AS (
    SELECT contract, string_agg(segment, '>' ORDER BY month) AS segment_path,
        max(segment) FILTER (month = (SELECT max(month) FROM segments)) AS latest
    FROM segments GROUP BY contract)
SELECT contract, first_date, last_date, active_days, total_seconds, {sql.TASTE} AS taste,
    segment_path, coalesce(latest, 'Inactive') AS current_segment
FROM lifetime JOIN paths USING (contract)"""


def segment_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate of each current segment to validate the segmentation."""
    profiles_df = lifecycle.profiles(dataset.daily_usage(spark, data_dir))
    return lifecycle.compute_churn_by_segment(
        profiles_df, dataset.churn_labels(spark, data_dir)
    )


SEGMENT_CHURN_RATES_SQL = f"""
WITH {_STATES}
SELECT state AS segment, count(*) AS contracts, count(*) FILTER (cancelled) AS cancelled,
    avg(churn_labels.cancelled::INT) AS churn_rate
FROM states JOIN churn_labels USING (contract)
WHERE month = (SELECT max(month) FROM states) AND churn_labels.cancelled IS NOT NULL
GROUP BY state"""


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose segment changed after month close due to late or repeated loads."""
    return restatement.find_restated_segments(dataset.daily_usage(spark, data_dir))


MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH judged AS (
    SELECT *, loaded_at >= last_day(log_date) + INTERVAL 48 HOUR AS is_late FROM daily_usage),
on_time AS (SELECT * FROM judged WHERE NOT is_late),
at_close AS (WITH {sql.build_segment_ctes("on_time")} SELECT * FROM segments),
today AS (WITH {sql.SEGMENT_CTES} SELECT * FROM segments),
late AS (
    SELECT {sql.MONTH} AS month, contract, count(*) FILTER (is_late) AS late_rows,
        (count(DISTINCT log_date) - count(DISTINCT log_date) FILTER (NOT is_late))::INT
            AS late_days,
        coalesce(sum({sql.ROW_SECONDS}) FILTER (is_late), 0)::BIGINT AS late_seconds
    FROM judged GROUP BY ALL)
SELECT month, contract, coalesce(at_close.segment, 'Inactive') AS closing_segment, today.segment,
    late_rows, late_days, late_seconds
FROM today JOIN late USING (month, contract) LEFT JOIN at_close USING (month, contract)
WHERE closing_segment != today.segment"""


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each campaign's effect on subsequent viewing and churn against its control group."""
    readers = dataset.campaigns, dataset.daily_usage, dataset.churn_labels
    return campaigns.compute_uplift(*(reader(spark, data_dir) for reader in readers))


_COMPARISONS = ", ".join(
    f"""avg(m_{name}) FILTER (arm = 'contacted') AS contacted_{name},
    avg(m_{name}) FILTER (arm = 'control') AS control_{name},
    contacted_{name} - control_{name} AS {name}_uplift,
    sqrt(var_samp(m_{name}) FILTER (arm = 'contacted') / count(m_{name}) FILTER (arm = 'contacted')
        + var_samp(m_{name}) FILTER (arm = 'control') / count(m_{name}) FILTER (arm = 'control'))
        AS {name}_error""" for name in campaigns.MEASURES
)

CAMPAIGN_UPLIFT_SQL = f"""
WITH members AS (
    SELECT campaign, contract, min(sent_on) AS start,
        CASE WHEN bool_and(in_control_group) THEN 'control'
             WHEN bool_or(in_control_group) THEN 'mixed' ELSE 'contacted' END AS arm
    FROM campaigns WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL),
measured AS (
    SELECT campaign, contract, start, arm, cancelled::INT AS m_churn,
        coalesce(sum({sql.ROW_SECONDS}) FILTER (log_date - start BETWEEN 1 AND 30), 0) AS m_seconds,
        m_seconds - coalesce(sum({sql.ROW_SECONDS}) FILTER (start - log_date BETWEEN 1 AND 30), 0)
            AS m_change
    FROM members LEFT JOIN daily_usage USING (contract) LEFT JOIN churn_labels USING (contract)
    GROUP BY 1, 2, 3, 4, 5)
SELECT campaign, count(*) FILTER (arm = 'contacted') AS contacted_contracts,
    count(*) FILTER (arm = 'control') AS control_contracts,
    count(*) FILTER (arm = 'mixed') AS mixed_contracts,
    count(*) FILTER (arm != 'mixed' AND (start BETWEEN (SELECT min(log_date) + 30 FROM daily_usage)
        AND (SELECT max(log_date) - 30 FROM daily_usage)) IS NOT TRUE) AS cut_short,
    {_COMPARISONS}
FROM measured GROUP BY campaign"""
