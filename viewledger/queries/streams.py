"""Streaming queries, each run by replaying a full input table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators.json_lines import ingest
from viewledger.queries import inputs
from viewledger.queries import shared_sql as sql
from viewledger.sources import dataset
from viewledger.streaming import live_tables
from viewledger.streaming.day_close import DayCloser
from viewledger.streaming.replay import StreamJob, replay, replay_lines
from viewledger.workspace import generate_staging_path, unsorted_writes


def _replay_log(
    spark: SparkSession, data_dir: str, job: StreamJob, unused: list[str]
) -> None:
    replay(dataset.viewing_log(spark, data_dir), "received_at", job, unused)


def _replay_daily_table(spark: SparkSession, data_dir: str, job: StreamJob) -> None:
    replay(dataset.daily_usage(spark, data_dir), "loaded_at", job)


def stream_daily_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily table incrementally as JSON log files arrive; return the final table."""
    app_categories_df = dataset.app_categories(spark, data_dir)
    daily_table = live_tables.daily_table(generate_staging_path(spark, "daily"))
    replay_lines(
        dataset.log_lines(spark, data_dir),
        lambda lines_df, runner: live_tables.maintain_daily(
            ingest(lines_df), app_categories_df, daily_table, runner
        ),
    )
    return daily_table.read(spark)


STREAM_DAILY_ETL_SQL = f"WITH {sql.DAILY_FROM_LINES_CTES} SELECT * FROM wide"


def stream_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the latest version of each record as corrections arrive."""
    record_table = live_tables.record_table(generate_staging_path(spark, "records"))
    _replay_log(
        spark,
        data_dir,
        lambda log_df, runner: live_tables.maintain_current_records(
            log_df, record_table, runner
        ),
        unused=["device"],
    )
    with unsorted_writes(spark):
        record_table.settle(spark)
    return record_table.read(spark)


STREAM_RECORD_DEDUP_SQL = sql.CURRENT_RECORDS


def stream_hourly_category_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed per hour and category, including records that cleaning would drop."""
    app_categories_df = dataset.app_categories(spark, data_dir)
    hourly_table = live_tables.hourly_table(generate_staging_path(spark, "hourly"))
    _replay_log(
        spark,
        data_dir,
        lambda log_df, runner: live_tables.maintain_hourly_load(
            log_df, app_categories_df, hourly_table, runner
        ),
        unused=["record_id", "file_name", "device"],
    )
    return hourly_table.read(spark)


STREAM_HOURLY_CATEGORY_LOAD_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start,
    if({sql.IS_INCOMPLETE}, 'Missing', coalesce(category, 'Error')) AS category, count(*) AS records,
    try_cast(coalesce(sum(total_duration), 0) AS BIGINT) AS total_seconds
FROM viewing_log LEFT JOIN app_categories USING (app_name)
WHERE received_at IS NOT NULL GROUP BY 1, 2"""


def stream_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day's totals once, 48 hours after the day starts, excluding late records."""
    history_df, app_categories_df = inputs.load_log_and_apps(spark, data_dir)
    closer = DayCloser(generate_staging_path(spark, "days"))
    replay(
        history_df,
        "received_at",
        lambda log_df, runner: closer.start(log_df, app_categories_df, runner),
    )
    closer.finish(spark)
    return closer.published.read(spark)


STREAM_DAY_CLOSE_SQL = f"""
WITH {sql.DAILY_FROM_LOG_CTES}
SELECT contract, log_date, category, sum(total_duration)::BIGINT AS total_duration,
    count(*) AS records
FROM usable WHERE received_at < log_date + INTERVAL 48 HOUR
GROUP BY ALL HAVING sum(usable.total_duration) BETWEEN 0 AND 86400"""


def stream_monthly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update month-to-date totals, taste and most-watched category as daily rows are appended."""
    table = live_tables.statistics_table(generate_staging_path(spark, "statistics"))
    _replay_daily_table(
        spark,
        data_dir,
        lambda daily_df, runner: live_tables.maintain_statistics(
            daily_df, table, runner
        ),
    )
    return table.read(spark)


STREAM_MONTHLY_STATISTICS_SQL = f"WITH {sql.STATISTICS_CTES} SELECT * FROM statistics"


def stream_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each contract's monthly RFM segment incrementally from the viewing log."""
    app_categories_df = dataset.app_categories(spark, data_dir)
    daily_table = live_tables.daily_table(generate_staging_path(spark, "daily"))
    segment_table = live_tables.segment_table(generate_staging_path(spark, "segments"))
    _replay_log(
        spark,
        data_dir,
        lambda log_df, runner: live_tables.maintain_segments(
            log_df, app_categories_df, daily_table, segment_table, runner
        ),
        unused=["record_id", "device", "received_at"],
    )
    return segment_table.read(spark)


STREAM_RFM_SEGMENTS_SQL = f"""
WITH {sql.DAILY_FROM_LOG_CTES}, {sql.build_segment_ctes("wide")}
SELECT month, contract, recency, frequency, monetary, segment FROM segments"""


def stream_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a contract has been inactive for 15 days."""
    alert_table = live_tables.AlertTable(generate_staging_path(spark, "alerts"))
    _replay_daily_table(
        spark,
        data_dir,
        lambda daily_df, runner: live_tables.maintain_inactivity_alerts(
            daily_df, alert_table, runner
        ),
    )
    return alert_table.read(spark)


STREAM_INACTIVITY_ALERTS_SQL = """
SELECT contract, log_date AS last_active, log_date + 15 AS alert_date,
    lead(log_date) OVER (PARTITION BY contract ORDER BY log_date) AS returned_on
FROM (SELECT DISTINCT contract, log_date FROM daily_usage)
QUALIFY coalesce(returned_on > alert_date, true) AND alert_date <= max(log_date) OVER ()"""
