"""Queries for viewing totals, tastes, most-watched categories and their rankings."""

from pyspark.sql import DataFrame, SparkSession

from viewledger import schema
from viewledger.operators import monthly, reshape, segments
from viewledger.operators.daily import DAY_KEY
from viewledger.plans import analysis
from viewledger.plans.export import EXPORT_SCHEMAS, REPORT_LABELS, export_daily_table
from viewledger.queries import inputs
from viewledger.queries import shared_sql as sql
from viewledger.sources import dataset
from viewledger.sources.tables import CsvFolder
from viewledger.workspace import generate_staging_path

_LIFETIME = (
    f"lifetime AS (SELECT contract, {sql.DURATION_SUMS} FROM daily_usage GROUP BY ALL)"
)


def monthly_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly totals, taste and most-watched category to a table and as CSV."""
    warehouse = inputs.create_warehouse(spark)
    source = dataset.daily_usage_table(data_dir)
    analysis.write_statistics(
        spark, source, warehouse.statistics, warehouse.statistics_csv
    )
    return warehouse.statistics.read(spark)


MONTHLY_STATISTICS_JOB_SQL = f"WITH {sql.STATISTICS_CTES} SELECT * FROM statistics"


def analytics_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly statistics and all reports, and return summary metrics per month."""
    warehouse = inputs.create_warehouse(spark)
    source = dataset.daily_usage_table(data_dir)
    scored_df = analysis.run_analysis(
        spark, source, warehouse.statistics, warehouse.statistics_csv, warehouse.reports
    )
    return segments.summarize_months(scored_df)


ANALYTICS_REPORT_JOB_SQL = f"""
WITH {sql.STATISTICS_CTES}, {sql.SEGMENT_CTES},
leads AS (SELECT month, most_watch, count(*) AS n FROM statistics GROUP BY ALL),
tops AS (
    SELECT month, sum(n)::BIGINT AS statistics_rows,
        first(most_watch ORDER BY n DESC, most_watch) AS top_category
    FROM leads GROUP BY ALL)
SELECT month, count(*) AS contracts, statistics_rows, top_category,
    count(*) FILTER (segment = 'Low') AS low_contracts,
    count(*) FILTER (segment = 'Mid') AS mid_contracts,
    count(*) FILTER (segment = 'High') AS high_contracts
FROM segments JOIN tops USING (month) GROUP BY ALL"""


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly totals as CSV and read every value back unchanged."""
    csv_folder = CsvFolder(
        generate_staging_path(spark, "export"), schema.MONTHLY_TOTALS
    )
    csv_folder.append(inputs.load_monthly_totals(spark, data_dir))
    return csv_folder.read(spark)


CSV_ROUND_TRIP_SQL = f"WITH {sql.STATISTICS_CTES} SELECT * FROM totals"


def labelled_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily, long and monthly CSVs with the report labels, and return control totals."""
    folders = {name: generate_staging_path(spark, name) for name in EXPORT_SCHEMAS}
    return export_daily_table(
        spark, dataset.daily_usage_table(data_dir), folders, REPORT_LABELS
    )


LABELLED_EXPORT_JOB_SQL = f"""
WITH {sql.STATISTICS_CTES},
long_days AS {sql.unpivot_sql("daily_usage", "log_date, contract")},
exported(export_name, period, heading, contract, amount) AS (
    SELECT 'daily', log_date::TEXT, category || '_Duration', contract, total_duration FROM long_days
    UNION ALL
    SELECT 'long', log_date::TEXT, (MAP {schema.VIETNAMESE_NAMES})[category],
        contract, total_duration
    FROM long_days
    UNION ALL
    SELECT 'monthly', month, category || '_Duration', contract, total_duration
    FROM {sql.unpivot_sql("statistics", "month, contract")})
SELECT export_name, period, heading, count(*) AS entries, count(DISTINCT contract) AS contracts,
    try_cast(sum(amount) AS BIGINT) AS total_seconds
FROM exported WHERE amount IS NOT NULL GROUP BY ALL"""


def zero_filled_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly statistics with null durations filled with zero, for charting."""
    return reshape.fill_null_durations(inputs.statistics(spark, data_dir))


ZERO_FILLED_MONTHLY_SQL = f"""
WITH {sql.STATISTICS_CTES}
SELECT month, contract, coalesce(COLUMNS('_duration$'), 0), taste, most_watch FROM statistics"""


def unpivot_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the daily table to one row per category, for tools that expect long format."""
    return reshape.to_long(dataset.daily_usage(spark, data_dir), DAY_KEY)


UNPIVOT_DAILY_SQL = (
    f"SELECT * FROM {sql.unpivot_sql('daily_usage', 'contract, log_date')}"
)


def monthly_category_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seconds per month, contract and category in long format, null if not watched."""
    return reshape.to_long(
        inputs.load_monthly_totals(spark, data_dir), monthly.MONTH_KEY
    )


MONTHLY_CATEGORY_TOTAL_SQL = f"WITH {sql.STATISTICS_CTES} SELECT * FROM long_totals"


def unpivot_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each contract's lifetime totals into five rows labelled ``<category>_Duration``."""
    return reshape.to_long(
        inputs.load_lifetime_totals(spark, data_dir), ["contract"], "_Duration"
    )


UNPIVOT_CATEGORY_TOTALS_SQL = f"""
SELECT contract, category || '_Duration' AS category, sum(total_duration)::BIGINT AS total_duration
FROM {sql.unpivot_sql("daily_usage", "contract")} GROUP BY ALL"""


def contract_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's taste: the set of categories it has ever watched."""
    return monthly.compute_tastes(dataset.daily_usage(spark, data_dir))


CONTRACT_TASTE_SQL = f"""
WITH {_LIFETIME}
SELECT contract, {sql.TASTE} AS taste, list_count([{sql.DURATION_COLUMNS}])::INT AS categories
FROM lifetime"""


def most_watched_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's most-watched category, with one row per tied category."""
    return monthly.find_most_watched(inputs.load_lifetime_totals(spark, data_dir))


MOST_WATCHED_CATEGORY_SQL = f"""
WITH {_LIFETIME},
leaders AS (
    SELECT contract, category AS most_watch, total_duration
    FROM {sql.unpivot_sql("lifetime", "contract")}
    QUALIFY rank() OVER (PARTITION BY contract ORDER BY total_duration DESC NULLS LAST) = 1)
SELECT *, (count(*) OVER (PARTITION BY contract))::INT AS tied FROM leaders"""


def taste_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common tastes in each month."""
    return monthly.top_tastes(inputs.statistics(spark, data_dir, wide=True))


TASTE_TOP5_SQL = f"""
WITH {sql.STATISTICS_CTES}
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, taste))::INT AS place,
    taste, count(*) AS row_count
FROM statistics GROUP BY month, taste QUALIFY place <= 5"""


def most_watch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's categories by the number of contracts that watched them most."""
    return monthly.most_watch_counts(inputs.statistics(spark, data_dir, wide=True))


MOST_WATCH_COUNTS_SQL = f"""
WITH {sql.STATISTICS_CTES}
SELECT month, most_watch, count(*) AS contracts,
    (row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, most_watch))::INT AS place
FROM statistics GROUP BY month, most_watch"""


def top_contracts_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 contracts by viewing time for each month and category."""
    return monthly.find_top_contracts(inputs.load_monthly_totals(spark, data_dir))


TOP_CONTRACTS_PER_CATEGORY_SQL = f"""
WITH {sql.STATISTICS_CTES}
SELECT month, category,
    (row_number() OVER (PARTITION BY month, category ORDER BY total_duration DESC, contract))::INT
        AS place,
    contract, total_duration
FROM long_totals WHERE total_duration IS NOT NULL QUALIFY place <= 100"""
