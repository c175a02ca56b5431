"""Job entry points for schedulers, taking paths and plain values as arguments."""

import logging
import tomllib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators import json_lines, log_quality, monthly, rfm, table_quality
from viewledger.operators.calendar import collect_distinct_days, get_month_labels
from viewledger.operators.segments import summarize_months
from viewledger.plans import analysis, export, load, maintenance
from viewledger.queries.catalog import get_all_queries
from viewledger.sources import dataset, log_folder
from viewledger.sources.warehouse import DatabaseWarehouse, Warehouse
from viewledger.streaming import live_tables
from viewledger.streaming.runner import StreamRunner

_log = logging.getLogger(__name__)

UPDATE_MODES = {
    "new-days": maintenance.append_new_days,
    "replace-days": maintenance.replace_days,
    "upsert": maintenance.upsert_rows,
}


def _load_app_categories(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None:
        return dataset.default_app_categories(spark)
    return dataset.read_validated_app_categories(spark, path)


def _load_settings(path: str) -> dict:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


def _open(root: str, database: str | None, single_csv_file: bool = False) -> Warehouse:
    if database is None:
        return Warehouse(root, single_csv_file)
    return DatabaseWarehouse(root, single_csv_file, settings=_load_settings(database))


def run_all(
    spark: SparkSession,
    logs: str,
    warehouse: str,
    apps: str | None = None,
    load_id: str | None = None,
    database: str | None = None,
    single_csv_file: bool = False,
) -> DataFrame:
    """Load a log directory, run the full analysis and return each contract's segment."""
    tables = _open(warehouse, database, single_csv_file)
    app_categories_df = _load_app_categories(spark, apps)
    return analysis.load_and_analyse(
        spark, logs, app_categories_df, tables, load_id, with_reports=True
    )


def load_logs(
    spark: SparkSession,
    logs: str,
    warehouse: str,
    apps: str | None = None,
    load_id: str | None = None,
    database: str | None = None,
    single_csv_file: bool = False,
) -> None:
    """Append all files in a log directory to the daily table and its CSV export."""
    tables = _open(warehouse, database, single_csv_file)
    load.load_folder(
        spark,
        logs,
        _load_app_categories(spark, apps),
        tables.daily,
        tables.daily_csv,
        load_id,
    )


def sum_day(
    spark: SparkSession, logs: str, file_name: str, apps: str | None = None
) -> DataFrame:
    """Aggregate one daily log file into seconds watched per contract and category."""
    return load.process_day(spark, logs, file_name, _load_app_categories(spark, apps))


def update_days(
    spark: SparkSession,
    mode: str,
    logs: str,
    warehouse: str,
    apps: str | None = None,
    database: str | None = None,
) -> None:
    """Append, replace or upsert new or corrected days in the daily table."""
    daily_table = _open(warehouse, database).daily
    changed_days = UPDATE_MODES[mode](
        load.read_log(spark, logs), _load_app_categories(spark, apps), daily_table
    )
    _log.info(
        "Days changed: %d. Months to refresh: %s",
        len(changed_days),
        get_month_labels(changed_days),
    )


def analyse(
    spark: SparkSession,
    warehouse: str,
    months: Sequence[str] | None = None,
    database: str | None = None,
    single_csv_file: bool = False,
) -> DataFrame:
    """Write the monthly statistics and all reports, and return a summary per month."""
    tables = _open(warehouse, database, single_csv_file)
    outputs = tables.statistics, tables.statistics_csv, tables.reports
    return summarize_months(
        analysis.run_analysis(spark, tables.daily, *outputs, months)
    )


def refresh(
    spark: SparkSession,
    warehouse: str,
    months: Sequence[str],
    database: str | None = None,
) -> None:
    """Recompute only the statistics table for the given months, after their daily data changes."""
    tables = _open(warehouse, database)
    maintenance.refresh_statistics(tables.daily.read(spark), tables.statistics, months)


def segment(
    spark: SparkSession,
    warehouse: str,
    months: Sequence[str] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Compute monthly RFM scores and assign each contract to the Low, Mid or High segment."""
    return analysis.segment_contracts(spark, _open(warehouse, database).daily, months)


def publish(spark: SparkSession, warehouse: str, database: str | None = None) -> None:
    """Update the contract profiles and segment history tables."""
    tables = _open(warehouse, database)
    analysis.publish_profiles(spark, tables.daily, tables.profiles)
    segments_df = rfm.with_segment(monthly.contract_months(tables.daily.read(spark)))
    maintenance.merge_segment_months(segments_df, tables.segment_history)


def audit(spark: SparkSession, logs: str) -> DataFrame:
    """Check a log directory for missing days and for empty, unexpected or late files."""
    files_df = log_folder.list_files(spark, logs)
    lines_df = log_folder.read_all_files(spark, logs)
    return log_quality.audit_folder(files_df, lines_df).orderBy("file_name")


def drift(spark: SparkSession, logs: str) -> DataFrame:
    """Report schema drift: count payload fields and value types per file, undeclared ones first."""
    drift_df = json_lines.profile_schema_drift(log_folder.read_all_files(spark, logs))
    return drift_df.orderBy("declared", "file_name", "field", "kind")


def quarantine(
    spark: SparkSession,
    logs: str,
    warehouse: str,
    apps: str | None = None,
    load_id: str | None = None,
) -> None:
    """Write each raw line to the accepted records, or to quarantine with its rejection reason."""
    tables = Warehouse(warehouse)
    lines_df = log_folder.read_all_files(spark, logs)
    outputs = tables.accepted_records, tables.quarantine
    load.screen_lines(lines_df, _load_app_categories(spark, apps), *outputs, load_id)


def validate(
    spark: SparkSession, warehouse: str, database: str | None = None
) -> DataFrame:
    """Validate each day in the daily table against the load rules, listing failures first."""
    validation_df = table_quality.validate_days(
        _open(warehouse, database).daily.read(spark)
    )
    return validation_df.orderBy("passed", "log_date")


def compact(spark: SparkSession, warehouse: str, database: str | None = None) -> None:
    """Deduplicate the daily table after repeated appends, rewriting only the affected days."""
    daily_table = _open(warehouse, database).daily
    if database is None:
        compacted_days = maintenance.compact_doubled_days(spark, daily_table)
    else:
        compacted_days = collect_distinct_days(
            maintenance.repair_database(spark, daily_table).filter("copies > 1")
        )
    _log.info(
        "Days compacted: %d. Months to refresh: %s",
        len(compacted_days),
        get_month_labels(compacted_days),
    )


def deliver(
    spark: SparkSession,
    warehouse: str,
    target: str,
    wording: str | None = None,
    database: str | None = None,
    single_csv_file: bool = False,
) -> DataFrame:
    """Export daily, long-format and monthly CSVs with custom labels, and return control totals."""
    labels = (
        export.ExportLabels(**_load_settings(wording))
        if wording
        else export.REPORT_LABELS
    )
    output_dirs = {name: f"{target}/{name}" for name in export.EXPORT_SCHEMAS}
    return export.export_daily_table(
        spark, _open(warehouse, database).daily, output_dirs, labels, single_csv_file
    )


def follow(
    spark: SparkSession,
    logs: str,
    warehouse: str,
    apps: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream incoming log files into the live daily and segment tables."""
    live_dir = Warehouse(warehouse).live
    segment_table = live_tables.segment_table(f"{live_dir}/segments")
    live_tables.maintain_segments(
        json_lines.ingest(log_folder.stream_daily_files(spark, logs)),
        _load_app_categories(spark, apps),
        live_tables.daily_table(f"{live_dir}/daily"),
        segment_table,
        StreamRunner(f"{live_dir}/checkpoint", every),
    ).awaitTermination()
    return segment_table.read(spark)


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against a data directory."""
    return get_all_queries()[name](spark, data_dir)


COMMANDS = {
    "run": run_all,
    "load": load_logs,
    "day": sum_day,
    "update": update_days,
    "analyse": analyse,
    "refresh": refresh,
    "segment": segment,
    "publish": publish,
    "audit": audit,
    "drift": drift,
    "quarantine": quarantine,
    "validate": validate,
    "compact": compact,
    "export": deliver,
    "follow": follow,
    "query": query,
}
