"""Recency, frequency and monetary (RFM) scoring and monthly segmentation queries."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators import rfm, segments
from viewledger.plans import analysis
from viewledger.queries import inputs
from viewledger.queries import shared_sql as sql
from viewledger.sources import dataset


def rfm_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every contract per month and assign it to the Low, Mid or High segment."""
    return analysis.segment_contracts(spark, dataset.daily_usage_table(data_dir))


RFM_SEGMENTATION_JOB_SQL = f"""
WITH {sql.SEGMENT_CTES}
SELECT * EXCLUDE (segment), concat_ws(',', r_score, f_score, m_score) AS rfm_cell,
    printf('%.2f', (r_score + f_score + m_score) / 3) AS rfm_score, segment
FROM segments"""


def recency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from each contract's last viewing to month end, with the recency score."""
    return rfm.score_recency(inputs.load_contract_months(spark, data_dir))


RECENCY_SCORE_SQL = (
    f"WITH {sql.SEGMENT_CTES} SELECT month, contract, recency, r_score FROM segments"
)


def frequency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's active days per month, with the frequency score."""
    return rfm.score_frequency(inputs.load_contract_months(spark, data_dir))


FREQUENCY_SCORE_SQL = f"""
WITH {sql.SEGMENT_CTES} SELECT month, contract, frequency, f_score FROM segments"""


def monetary_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's viewing time per month, with the monetary score."""
    return rfm.score_monetary(inputs.load_contract_months(spark, data_dir))


MONETARY_SCORE_SQL = (
    f"WITH {sql.SEGMENT_CTES} SELECT month, contract, monetary, m_score FROM segments"
)


def rfm_quartile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the RFM metrics using per-month quartiles instead of fixed thresholds."""
    return rfm.score_by_quartile(inputs.load_contract_months(spark, data_dir))


RFM_QUARTILE_SCORES_SQL = f"""
WITH {sql.SEGMENT_CTES},
filled AS (SELECT * REPLACE (coalesce(monetary, 0) AS monetary) FROM measures),
cuts AS (
    SELECT month, quantile_disc(recency, [0.25, 0.5, 0.75]) AS r,
        quantile_disc(frequency, [0.25, 0.5, 0.75]) AS f,
        quantile_disc(monetary, [0.25, 0.5, 0.75]) AS m
    FROM filled GROUP BY ALL)
SELECT filled.*, (4 - len(list_filter(r, lambda q: recency > q)))::INT AS r_score,
    (1 + len(list_filter(f, lambda q: frequency > q)))::INT AS f_score,
    (1 + len(list_filter(m, lambda q: monetary > q)))::INT AS m_score
FROM filled JOIN cuts USING (month)"""


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Low, Mid and High contracts in each month."""
    return segments.segment_counts(inputs.segments(spark, data_dir))


SEGMENT_COUNTS_SQL = f"""
WITH {sql.SEGMENT_CTES},
grid AS (
    SELECT month, unnest(['Low', 'Mid', 'High']) AS segment, unnest([1, 2, 3]) AS segment_order
    FROM (SELECT DISTINCT month FROM segments))
SELECT grid.*, count(contract) AS contracts
FROM grid LEFT JOIN segments USING (month, segment) GROUP BY ALL"""


def segment_score_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean RFM scores per month and segment."""
    return segments.score_means(inputs.segments(spark, data_dir))


SEGMENT_SCORE_MEANS_SQL = f"""
WITH {sql.SEGMENT_CTES}
SELECT month, segment, avg(r_score) AS mean_r_score, avg(f_score) AS mean_f_score,
    avg(m_score) AS mean_m_score
FROM segments GROUP BY ALL"""


def rfm_cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize contract count and viewing time per RFM cell, for finer-grained targeting."""
    return segments.summarize_rfm_cells(inputs.segments(spark, data_dir))


RFM_CELL_SUMMARY_SQL = f"""
WITH {sql.SEGMENT_CTES}
SELECT month, concat_ws(',', r_score, f_score, m_score) AS rfm_cell, segment, count(*) AS contracts,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS contract_share,
    coalesce(sum(monetary), 0)::BIGINT AS total_seconds
FROM segments GROUP BY month, rfm_cell, segment"""


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewers, favourites and viewing time per month, segment and category."""
    return segments.compute_category_mix(inputs.segments(spark, data_dir))


SEGMENT_CATEGORY_MIX_SQL = f"""
WITH {sql.STATISTICS_CTES}, {sql.SEGMENT_CTES},
compared AS (
    SELECT *, max(total_duration) OVER (PARTITION BY month, contract) AS largest FROM long_totals),
mix AS (
    SELECT month, segment, category, count(total_duration) AS viewers,
        count(*) FILTER (total_duration = largest) AS favourites,
        coalesce(sum(total_duration), 0)::BIGINT AS total_seconds
    FROM compared JOIN segments USING (month, contract) GROUP BY ALL)
SELECT *, total_seconds / nullif(sum(total_seconds) OVER (PARTITION BY month, segment), 0)
    AS time_share
FROM mix"""


def segment_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 10% random sample of each segment as a campaign control group."""
    return segments.draw_stratified_sample(inputs.segments(spark, data_dir))
