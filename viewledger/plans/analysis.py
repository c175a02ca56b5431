"""The monthly analysis of the stored daily table."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, localtimestamp

from viewledger.functions.scores import DEFAULT_THRESHOLDS, RfmThresholds
from viewledger.models.outcome import ModelResult
from viewledger.operators import distribution, lifecycle, monthly, rfm, segments
from viewledger.operators.calendar import filter_by_months
from viewledger.plans.load import load_folder, store_and_export
from viewledger.sources.frames import get_schema_ddl, create_small_df
from viewledger.sources.tables import CsvFolder, ParquetTable, Table
from viewledger.sources.warehouse import Warehouse
from viewledger.workspace import materialize

_log = logging.getLogger(__name__)


def _read_daily(
    spark: SparkSession, source: Table, months: Sequence[str] | None
) -> DataFrame:
    daily = source.read(spark)
    return daily if months is None else filter_by_months(daily, months)


def write_statistics(
    spark: SparkSession,
    source: Table,
    target: Table,
    export: CsvFolder,
    months: Sequence[str] | None = None,
    load_id: str | None = None,
) -> None:
    """Append the statistics for ``months`` (default: all) to a table and a CSV folder."""
    totals = monthly.compute_monthly_totals(_read_daily(spark, source, months))
    store_and_export(
        monthly.compute_monthly_statistics(totals), target, export, load_id
    )


def segment_contracts(
    spark: SparkSession,
    source: Table,
    months: Sequence[str] | None = None,
    thresholds: RfmThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Score and segment every contract in each of ``months`` (default: all)."""
    daily = _read_daily(spark, source, months)
    return rfm.format_rfm_table(
        rfm.with_segment(monthly.contract_months(daily), thresholds)
    )


def run_analysis(
    spark: SparkSession,
    source: Table,
    target: Table,
    export: CsvFolder,
    report_folder: str | None = None,
    months: Sequence[str] | None = None,
    thresholds: RfmThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the whole analysis from a single scan of the daily table. The job is idempotent.

    Overwrites ``months`` (default: all) in ``target``, in ``export`` and, if ``report_folder`` is
    given, in each report table under it. A month with no source rows is cleared in all of
    them. Returns one row per month and contract with totals, scores and segment.
    """
    daily = _read_daily(spark, source, months)
    scored = materialize(rfm.with_segment(monthly.contract_months(daily), thresholds))
    statistics = monthly.compute_monthly_statistics(scored)
    writes = [
        partial(_replace_months, target, statistics, months),
        partial(_replace_exported_months, export, statistics, months),
    ]
    if report_folder:
        reports = {
            "top_tastes": (monthly.top_tastes, statistics),
            "most_watched": (monthly.most_watch_counts, statistics),
            "quartiles": (distribution.approximate_quartiles, statistics),
            "box_plots": (distribution.boxplot_statistics, statistics),
            "segment_sizes": (segments.segment_counts, scored),
            "segment_scores": (segments.score_means, scored),
        }
        for name, (report, input_df) in reports.items():
            writes.append(
                partial(
                    _write_report, report, input_df, f"{report_folder}/{name}", months
                )
            )
    _run_concurrently(spark, writes)
    return scored


def _replace_months(
    table: Table, rows: DataFrame, months: Sequence[str] | None
) -> None:
    table.recover(rows.sparkSession)
    table.replace(
        rows, table.partitions(rows.sparkSession) if months is None else months
    )


def _replace_exported_months(
    export: CsvFolder, rows: DataFrame, months: Sequence[str] | None
) -> None:
    if months is not None:
        export.recover(rows.sparkSession)
        retained_rows = export.read(rows.sparkSession).filter(
            ~col("month").isin(list(months))
        )
        rows = rows.unionByName(retained_rows)
    export.overwrite(rows)


def _write_report(
    report: Callable[[DataFrame], DataFrame],
    source: DataFrame,
    path: str,
    months: Sequence[str] | None,
) -> None:
    rows = report(source)
    sort_columns = tuple(
        name for name in ("place", "segment_order", "category") if name in rows.columns
    )
    table = ParquetTable(
        path, get_schema_ddl(rows), "month", rebalance=True, sort_by=sort_columns
    )
    _replace_months(table, rows, months)


def _run_concurrently(
    spark: SparkSession, writes: Sequence[Callable[[], object]]
) -> None:
    """Run writes concurrently, since the last stages of each leave most executors idle."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
        for future in futures:
            future.result()


def load_and_analyse(
    spark: SparkSession,
    folder: str,
    apps: DataFrame,
    warehouse: Warehouse,
    load_id: str | None = None,
    with_reports: bool = False,
) -> DataFrame:
    """Load a log folder, analyse the stored daily table, and return the RFM table.

    Rerunning with the same ``load_id`` repeats the analysis but skips the load.
    """
    load_folder(spark, folder, apps, warehouse.daily, warehouse.daily_csv, load_id)
    scored = run_analysis(
        spark,
        warehouse.daily,
        warehouse.statistics,
        warehouse.statistics_csv,
        warehouse.reports if with_reports else None,
    )
    return rfm.format_rfm_table(scored)


def publish_profiles(
    spark: SparkSession,
    source: Table,
    target: ParquetTable,
    thresholds: RfmThresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Overwrite the profile table with the current profiles."""
    target.overwrite(lifecycle.profiles(source.read(spark), thresholds))


def report_model_metrics(
    result: ModelResult, report_folder: str, model_name: str
) -> DataFrame:
    """Log a model's holdout metrics, append them to its report table, and return the predictions."""
    metrics = result.quality.first()
    _log.info("Held-out quality of the %s model: %s", model_name, metrics.asDict())
    report = create_small_df(
        result.quality.sparkSession, [metrics], get_schema_ddl(result.quality)
    )
    report = report.withColumn("measured_at", localtimestamp())
    ParquetTable(
        f"{report_folder}/{model_name}_quality", get_schema_ddl(report)
    ).append(report)
    return result.predictions
