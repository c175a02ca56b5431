"""Streaming queries that incrementally maintain keyed tables.

They use the same operators as the batch jobs. Spark keeps the running aggregates in its state
store and emits only the keys updated by each micro-batch.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    day,
    lit,
    map_filter,
    map_from_entries,
    map_zip_with,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from viewledger import schema
from viewledger.functions.categories import total_seconds, has_any_viewing
from viewledger.functions.dates import month_label
from viewledger.functions.scores import DEFAULT_THRESHOLDS, RfmThresholds
from viewledger.operators.activity import collect_active_dates, silences
from viewledger.operators.cleaning import filter_usable_records
from viewledger.operators.daily import nullify_implausible, sum_by_category
from viewledger.operators.feed import current_versions, compute_hourly_load
from viewledger.operators.monthly import (
    MONTH_KEY,
    compute_monthly_statistics,
    compute_monthly_totals,
)
from viewledger.operators.rfm import with_segment
from viewledger.sources.filesystem import FileSystem
from viewledger.streaming.keyed_table import KeyedTable
from viewledger.streaming.runner import StreamRunner
from viewledger.workspace import cached, unsorted_writes

# Bucketing uses the same hash as Spark's shuffle on the key, so each task writes to few buckets.
_DEFAULT_BUCKETS = 8
_TOMBSTONE = -1


def daily_table(path: str) -> KeyedTable:
    """Return the table of seconds per contract, day and category; see ``maintain_daily``."""
    return KeyedTable(
        path, schema.DAILY, ("log_date", "contract"), "trunc(log_date, 'month')"
    )


@dataclass(frozen=True)
class BucketedTable(KeyedTable):
    """A keyed table partitioned into a fixed number of ``buckets``."""

    buckets: int = _DEFAULT_BUCKETS

    def has_empty_bucket(self, spark: SparkSession) -> bool:
        return len(self.parts(spark)) < self.buckets


def record_table(path: str, num_buckets: int = _DEFAULT_BUCKETS) -> BucketedTable:
    """Return the table of current log record versions; see ``maintain_current_records``."""
    bucket_expr = f"pmod(hash(record_id), {num_buckets})"
    return BucketedTable(
        path,
        schema.CURRENT_RECORDS,
        ("record_id",),
        bucket_expr,
        current_versions,
        buckets=num_buckets,
    )


def hourly_table(path: str) -> KeyedTable:
    """Return the table of feed volume per hour and category; see ``maintain_hourly_load``."""
    return KeyedTable(path, schema.HOURLY_LOAD, ("hour_start", "category"))


def statistics_table(path: str) -> KeyedTable:
    """Return the table of month-to-date statistics per contract; see ``maintain_statistics``."""
    return KeyedTable(path, schema.MONTHLY_STATISTICS, MONTH_KEY, "month")


def segment_table(path: str, num_buckets: int = _DEFAULT_BUCKETS) -> KeyedTable:
    """Return the table of monthly segments per contract; see ``maintain_segments``."""
    partition_expr = f"concat(month, '_', pmod(hash(month, contract), {num_buckets}))"
    internal_schema = "day_seconds map<int, bigint>"
    return KeyedTable(
        path,
        schema.MONTHLY_SEGMENTS,
        MONTH_KEY,
        partition_expr,
        internal=internal_schema,
    )


@dataclass(frozen=True)
class AlertTable:
    """Inactivity alerts per contract; see ``maintain_inactivity_alerts``.

    A contract's pending alert is stored with its past alerts and becomes visible once the table's
    event-time clock reaches the alert date. Raising an alert therefore needs no read or rewrite.
    """

    path: str

    @property
    def silences(self) -> KeyedTable:
        return KeyedTable(self.path, schema.INACTIVITY_ALERTS, ("contract",))

    def clock(self, spark: SparkSession) -> date | None:
        """Return the latest activity date across all contracts."""
        date_markers = FileSystem(spark, self.path).names(f"{self.path}/clock")
        return max(map(date.fromisoformat, date_markers), default=None)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the alerts that are due."""
        return self.silences.read(spark).filter(col("alert_date") <= self.clock(spark))

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Replace the given contracts' alerts and advance the clock to their latest active date."""
        spark = df.sparkSession
        self.silences.upsert(df, batch)
        if (
            latest_date := self.silences.changes(spark, batch)
            .agg(F.max("last_active"))
            .first()[0]
        ):
            FileSystem(spark, self.path).make_folder(f"{self.path}/clock/{latest_date}")


def _upsert_days(daily: KeyedTable, sums: DataFrame, batch: int) -> None:
    daily.upsert(nullify_implausible(sums), batch, visible=has_any_viewing())


def maintain_daily(
    log_df: DataFrame, apps: DataFrame, daily: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain the daily table, deleting rows that no longer have any plausible sum.

    The state store holds unvalidated sums, so a sum that returns to the plausible range reappears.
    """
    return runner.start(
        sum_by_category(filter_usable_records(log_df, apps)),
        partial(_upsert_days, daily),
    )


def maintain_current_records(
    log_df: DataFrame, records: BucketedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain the current version of each record as duplicates and corrections arrive.

    The query is stateless because tracking every record ID would make the state as large as the
    log. The table deduplicates when it merges a bucket's batches, so a batch needs no shuffle of
    its own. A batch is deduplicated up front only if it may be the first in a bucket, since a
    bucket with a single batch is read without merging.
    """

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        if records.has_empty_bucket(batch_df.sparkSession):
            batch_df = current_versions(batch_df)
        elif "copies" not in batch_df.columns:
            batch_df = batch_df.withColumn("copies", lit(1))
        records.upsert(batch_df, batch)

    with unsorted_writes(log_df.sparkSession):
        return runner.start(log_df, write_batch)


def maintain_hourly_load(
    log_df: DataFrame, apps: DataFrame, hourly: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain the feed's record count and total seconds per hour and category."""
    return runner.start(compute_hourly_load(log_df, apps), hourly.upsert)


def maintain_statistics(
    daily: DataFrame, statistics: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain month-to-date statistics, leaving no stale row when the top category changes."""

    def write_batch(totals_df: DataFrame, batch: int) -> None:
        statistics.upsert(compute_monthly_statistics(totals_df), batch)

    return runner.start(compute_monthly_totals(daily), write_batch)


def maintain_segments(
    log_df: DataFrame,
    apps: DataFrame,
    daily: KeyedTable,
    segments: KeyedTable,
    runner: StreamRunner,
    thresholds: RfmThresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Maintain the daily table and the monthly contract segments derived from it.

    Retracting a sum can remove an entire day, so scores cannot be updated in place. Instead, each
    monthly row stores a map of seconds per day, and each batch merges its changed days into that
    map. Earlier daily rows are never read. A month's row is deleted when no plausible sum remains.
    """

    def write_batch(sums: DataFrame, batch: int) -> None:
        _upsert_days(daily, sums, batch)
        with cached(
            _group_days_by_month(daily.changes(sums.sparkSession, batch))
        ) as changes_df:
            existing_df = segments.look_up(changes_df).select(*MONTH_KEY, "day_seconds")
            rfm_df = _recompute_rfm_measures(
                changes_df.join(existing_df, list(MONTH_KEY), "left")
            )
            segments.upsert(
                with_segment(rfm_df, thresholds), batch, visible=col("frequency") > 0
            )

    return runner.start(
        sum_by_category(filter_usable_records(log_df, apps)), write_batch
    )


def _group_days_by_month(daily_changes_df: DataFrame) -> DataFrame:
    seconds = when(col("visible"), total_seconds()).otherwise(_TOMBSTONE)
    day_entry = struct(day("log_date"), seconds)
    grouped = daily_changes_df.groupBy(
        month_label("log_date").alias("month"), "contract"
    )
    return grouped.agg(map_from_entries(collect_list(day_entry)).alias("changed_days"))


def _recompute_rfm_measures(monthly_df: DataFrame) -> DataFrame:
    existing_days = coalesce("day_seconds", "changed_days")
    merged_days = map_zip_with(
        existing_days, "changed_days", lambda _, old, new: coalesce(new, old)
    )
    active_days = map_filter(merged_days, lambda _, seconds: seconds != _TOMBSTONE)
    return monthly_df.withColumn("day_seconds", active_days).selectExpr(
        "*",
        "day(last_day(to_date(month))) - array_max(map_keys(day_seconds)) AS recency",
        "size(day_seconds) AS frequency",
        "reduce(map_values(day_seconds), 0L, (total, seconds) -> total + seconds) AS monetary",
    )


def maintain_inactivity_alerts(
    daily: DataFrame,
    alerts: AlertTable,
    runner: StreamRunner,
    min_inactive_days: int = 15,
) -> StreamingQuery:
    """Maintain one alert per inactivity period of at least ``min_inactive_days``.

    Event time is the latest date seen across all contracts, so an alert is raised even if its
    contract never produces another row.
    """

    def write_batch(active_dates_df: DataFrame, batch: int) -> None:
        alerts.upsert(silences(active_dates_df, min_inactive_days), batch)

    return runner.start(collect_active_dates(daily), write_batch)
