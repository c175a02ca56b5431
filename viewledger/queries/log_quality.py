"""Data quality queries over the logs, including how many records pass load validation."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators import cleaning, feed, json_lines, log_quality
from viewledger.plans import load
from viewledger.queries import inputs
from viewledger.queries import shared_sql as sql
from viewledger.sources import dataset


def log_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw log lines and return the quarantined lines with their rejection reasons."""
    warehouse = inputs.create_warehouse(spark)
    lines_df = dataset.log_lines(spark, data_dir)
    apps_df = dataset.app_categories(spark, data_dir)
    load.screen_lines(
        lines_df, apps_df, warehouse.accepted_records, warehouse.quarantine
    )
    return warehouse.quarantine.read(spark)


LOG_LINE_QUARANTINE_SQL = f"""
WITH {sql.PARSED_LINES_CTES}
SELECT line_id, file_name, line_text,
    CASE WHEN {sql.FILE_DATE} IS NULL THEN 'bad_file_name'
         WHEN trim(line_text, ' ') = '' THEN 'blank'
         WHEN NOT is_object THEN 'not_json_object'
         WHEN NOT has_source THEN 'no_source'
         WHEN {sql.is_missing_sql("contract")} THEN 'missing_contract'
         WHEN {sql.is_missing_sql("app_name")} THEN 'missing_app'
         WHEN total_duration IS NULL THEN 'bad_duration'
         WHEN category IS NULL THEN 'unknown_app' END AS reason
FROM parsed_lines LEFT JOIN app_categories USING (app_name) WHERE reason IS NOT NULL"""


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields and value types in each file to detect schema drift."""
    return json_lines.profile_schema_drift(dataset.log_lines(spark, data_dir))


LOG_SCHEMA_DRIFT_SQL = f"""
WITH {sql.PARSED_LINES_CTES},
fields AS (
    SELECT file_name, unnest(json_keys(document, '$._source')) AS field,
        unnest(json_extract(document, '$._source.*'))::VARCHAR AS written
    FROM parsed_lines WHERE has_source),
kinds AS (
    SELECT file_name, field,
        CASE WHEN written[1] = '"' THEN 'string' WHEN written[1] = '{{' THEN 'object'
             WHEN written[1] = '[' THEN 'array' WHEN written IN ('true', 'false') THEN 'boolean'
             WHEN coalesce(written, 'null') = 'null' THEN 'null'
             WHEN regexp_full_match(written, '-?[0-9]+') THEN 'integer' ELSE 'fraction' END AS kind
    FROM fields)
SELECT file_name, field, kind, count(*) AS line_count,
    (field IN ('Contract', 'AppName') AND kind = 'string')
        OR (field = 'TotalDuration' AND kind = 'integer') AS declared
FROM kinds GROUP BY file_name, field, kind"""


def log_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the log folder for missing days and for empty, misnamed or late-arriving files."""
    files_df = dataset.log_files(spark, data_dir)
    lines_df = dataset.log_lines(spark, data_dir)
    return log_quality.audit_folder(files_df, lines_df)


LOG_FOLDER_AUDIT_SQL = f"""
WITH counts AS (SELECT file_name, count(*) AS lines FROM log_lines GROUP BY ALL),
found AS (SELECT *, {sql.FILE_DATE} AS log_date FROM log_files FULL JOIN counts USING (file_name))
SELECT file_name, log_date,
    CASE WHEN log_date IS NULL THEN 'stray' WHEN lines IS NULL THEN 'empty' ELSE 'ok' END AS status,
    coalesce(lines, 0) AS line_count, (landed_at::DATE - log_date)::INT AS delay_days
FROM found
UNION ALL
SELECT strftime(log_date, '%Y%m%d.json'), log_date, 'missing', 0, NULL
FROM {sql.date_spine_sql("found")} ANTI JOIN found USING (log_date)"""


def missing_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records missing a contract, app or duration, with a flag for each field."""
    log_df = dataset.viewing_log(spark, data_dir)
    return cleaning.filter_incomplete_records(log_df.drop("device", "received_at"))


MISSING_VALUE_ROWS_SQL = f"""
SELECT record_id, file_name, contract, app_name, total_duration,
    {sql.is_missing_sql("contract")} AS missing_contract, {sql.is_missing_sql("app_name")} AS missing_app,
    total_duration IS NULL AS missing_duration
FROM viewing_log WHERE {sql.IS_INCOMPLETE}"""


def unmapped_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find apps with no category mapping and the viewing time dropped for each."""
    return log_quality.unmapped_apps(*inputs.load_log_and_apps(spark, data_dir))


UNMAPPED_APPS_SQL = f"""
WITH unknown AS (
    SELECT app_name, count(*) AS records, count(DISTINCT contract) AS contracts,
        try_cast(sum(total_duration) AS BIGINT) AS total_seconds
    FROM viewing_log ANTI JOIN app_categories USING (app_name)
    WHERE NOT {sql.IS_INCOMPLETE} GROUP BY ALL)
SELECT unknown.*, category AS likely_category
FROM unknown
LEFT JOIN app_categories ON app_categories.app_name = {sql.normalize_name_sql("unknown.app_name")}"""


def daily_outlier_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range daily sums, with metrics to tell shared contracts from faulty devices."""
    return log_quality.find_outlier_sums(inputs.load_usable_records(spark, data_dir))


DAILY_OUTLIER_SUMS_SQL = f"""
WITH {sql.DAILY_FROM_LOG_CTES}
SELECT contract, log_date, category, try_cast(sum(total_duration) AS BIGINT) AS total_duration,
    count(*) AS records, count(DISTINCT device) AS devices, max(total_duration) AS longest_record,
    if(sum(total_duration) < 0, 'negative', 'over_day') AS reason
FROM usable GROUP BY ALL HAVING sum(usable.total_duration) NOT BETWEEN 0 AND 86400"""


def load_funnel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's record count into rows kept and rows dropped at each load step."""
    return log_quality.compute_load_funnel(*inputs.load_log_and_apps(spark, data_dir))


LOAD_FUNNEL_AUDIT_SQL = f"""
WITH screened AS (
    SELECT *, CASE WHEN {sql.FILE_DATE} IS NULL THEN 'bad_file' WHEN {sql.IS_INCOMPLETE} THEN 'missing'
                   WHEN category IS NULL THEN 'unmapped' END AS dropped_as
    FROM viewing_log LEFT JOIN app_categories USING (app_name)),
classed AS (
    SELECT *, coalesce(dropped_as, if(
        sum(total_duration) OVER (PARTITION BY file_name, dropped_as, contract, category)
            BETWEEN 0 AND 86400, 'kept', 'outlier')) AS outcome
    FROM screened)
SELECT file_name, count(*) AS records,
    count(*) FILTER (outcome = 'bad_file') AS bad_file_rows,
    count(*) FILTER (outcome = 'missing') AS missing_rows,
    count(*) FILTER (outcome = 'unmapped') AS unmapped_rows,
    count(*) FILTER (outcome = 'outlier') AS outlier_rows,
    count(*) FILTER (outcome = 'kept') AS kept_rows,
    coalesce(sum(total_duration) FILTER (outcome = 'kept'), 0)::BIGINT AS kept_seconds
FROM classed GROUP BY ALL"""


def record_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrival delay distribution per log date, to help choose a late-data cutoff."""
    return feed.compute_arrival_delays(inputs.load_usable_records(spark, data_dir))


RECORD_ARRIVAL_DELAYS_SQL = f"""
WITH {sql.DAILY_FROM_LOG_CTES},
delays AS (
    SELECT log_date, (received_at::DATE - log_date)::INT AS delay_days, count(*) AS records
    FROM usable GROUP BY ALL)
SELECT *, sum(records) OVER (PARTITION BY log_date ORDER BY delay_days NULLS LAST)
    / sum(records) OVER (PARTITION BY log_date) AS cumulative_share
FROM delays"""


def shared_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts with sums dropped as outliers on days when they used over three devices."""
    return log_quality.shared_contracts(inputs.load_usable_records(spark, data_dir))


SHARED_CONTRACTS_SQL = f"""
WITH {sql.DAILY_FROM_LOG_CTES},
per_day AS (
    SELECT contract, log_date, count(DISTINCT device) AS devices, count(*) AS records
    FROM usable GROUP BY ALL),
sums AS (
    SELECT contract, log_date, category, sum(total_duration) AS amount FROM usable GROUP BY ALL),
dropped AS (
    SELECT contract, count(*) AS dropped_sums, try_cast(sum(amount) AS BIGINT) AS dropped_seconds
    FROM sums JOIN per_day USING (contract, log_date)
    WHERE devices > 3 AND amount NOT BETWEEN 0 AND 86400 GROUP BY ALL)
SELECT contract, count(*) AS active_days, count(*) FILTER (devices > 3) AS shared_days,
    max(devices) AS peak_devices, sum(records)::BIGINT AS records, dropped_sums, dropped_seconds
FROM per_day JOIN dropped USING (contract) GROUP BY ALL"""


def faulty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find set-top boxes that report out-of-range durations and may need replacing."""
    return log_quality.faulty_devices(inputs.load_usable_records(spark, data_dir))


FAULTY_DEVICES_SQL = f"""
WITH {sql.DAILY_FROM_LOG_CTES},
judged AS (SELECT *, total_duration NOT BETWEEN 0 AND 86400 AS is_fault FROM usable)
SELECT device, count(*) AS records, count(*) FILTER (is_fault) AS faults,
    max(log_date) FILTER (is_fault) AS last_fault, avg(is_fault::INT) AS fault_share
FROM judged WHERE device IS NOT NULL GROUP BY device HAVING bool_or(is_fault)"""


def resend_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds that duplicate (resent) records add to each day of the daily table."""
    return feed.resend_inflation(*inputs.load_log_and_apps(spark, data_dir))


RESEND_INFLATION_SQL = f"""
WITH current_records AS ({sql.CURRENT_RECORDS}),
per_day AS (
    (WITH {sql.DAILY_FROM_LOG_CTES}
     SELECT log_date, total_duration AS loaded, 0 AS counted_once FROM kept
     UNION ALL SELECT DISTINCT log_date, 0, 0 FROM usable)
    UNION ALL
    (WITH {sql.build_daily_ctes("current_records")} SELECT log_date, 0, total_duration FROM kept))
SELECT log_date, sum(loaded)::BIGINT AS loaded_seconds,
    sum(counted_once)::BIGINT AS current_seconds,
    loaded_seconds - current_seconds AS surplus_seconds
FROM per_day GROUP BY log_date"""
