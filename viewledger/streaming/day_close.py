"""Finalize and publish each day's totals exactly once, after a grace period.

A Spark watermark would silently drop late rows, and which rows it drops would depend on batch
boundaries. Instead, lateness is determined from each row's own timestamps, and late rows go to a
separate table. On-time rows are aggregated per batch into a table partitioned by day, so closing
a day reads a single partition. That partition is shuffled only if multiple batches wrote to it.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from viewledger import schema
from viewledger.functions.aggregates import exact_sum
from viewledger.operators.cleaning import filter_usable_records
from viewledger.operators.daily import DAY_KEY, is_plausible
from viewledger.sources.frames import parse_schema
from viewledger.sources.tables import ParquetTable
from viewledger.streaming.keyed_table import KeyedTable
from viewledger.streaming.runner import StreamRunner
from viewledger.workspace import cached, session_settings, unsorted_writes

_SUM_KEY = (*DAY_KEY, "category")
_PARTIAL_SUMS = (
    "contract string, log_date date, category string, seconds decimal(38, 0), records bigint, "
    "closed_by_then date"
)
# Parquet footers store each column's max, but only the V2 reader supports aggregate pushdown.
_MAXIMA_FROM_FOOTERS = {
    "parquet.column.statistics.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.useV1SourceList": "",
}


def _merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    return partial_sums.groupBy(*_SUM_KEY).agg(
        F.sum("seconds").alias("seconds"),
        F.sum("records").alias("records"),
        F.max("closed_by_then").alias("closed_by_then"),
    )


@dataclass(frozen=True)
class DayCloser:
    """Closes each day ``open_hours`` after it starts. Tables are stored under ``root``."""

    root: str
    open_hours: int = 48

    @property
    def published(self) -> ParquetTable:
        """Final totals for closed days. Each load ID is the inclusive cutoff date of that load."""
        return ParquetTable(f"{self.root}/published", schema.CLOSED_DAYS, "log_date")

    @property
    def late(self) -> ParquetTable:
        """Usable records that arrived after their day closed or have no ``received_at``."""
        return ParquetTable(f"{self.root}/late", f"{schema.VIEWING_LOG}, log_date date")

    @property
    def partial_sums(self) -> KeyedTable:
        """Per-batch partial aggregates, written while each day was open."""
        path = f"{self.root}/partial_sums"
        return KeyedTable(
            path, _PARTIAL_SUMS, _SUM_KEY, "log_date", _merge_partial_sums
        )

    def start(
        self, log_df: DataFrame, apps: DataFrame, runner: StreamRunner
    ) -> StreamingQuery:
        """Start the streaming query. Records are expected in ``received_at`` order.

        An out-of-order record whose day is already published is routed to the late table.
        """
        spark = log_df.sparkSession
        with session_settings(spark, _MAXIMA_FROM_FOOTERS), unsorted_writes(spark):
            return runner.start(filter_usable_records(log_df, apps), self.take_batch)

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of usable records and publish any days that it closes.

        Only on-time records advance the cutoff date, so a record with a timestamp far in the
        future cannot close a day early.
        """
        spark = batch_df.sparkSession
        # The latest day that was already closed when the record was received.
        arrival_cutoff = expr(
            f"to_date(received_at - INTERVAL {self.open_hours} HOURS)"
        )
        cutoff = greatest(
            "closed_by_then", lit(self._closed_through(spark)).cast("date")
        )
        is_on_time = isnotnull("received_at") & (col("log_date") > cutoff)
        with_cutoff_df = batch_df.withColumn("closed_by_then", arrival_cutoff)
        # Cache the full row only for late records; the rest need just the aggregation columns.
        late_record = when(
            ~is_on_time, struct(*parse_schema(self.late.schema).names)
        ).alias("late")
        with cached(
            with_cutoff_df.select(
                *_SUM_KEY, "total_duration", "closed_by_then", late_record
            )
        ) as flagged_df:
            sums = flagged_df.filter("late IS NULL").groupBy(*_SUM_KEY)
            sums = sums.agg(
                exact_sum("total_duration").alias("seconds"),
                count("*").alias("records"),
                F.max("closed_by_then").alias("closed_by_then"),
            )
            late_df = flagged_df.filter("late IS NOT NULL").select("late.*")
            self.late.append(late_df.hint("rebalance"), f"batch-{batch_id}")
            self.partial_sums.upsert(sums.hint("rebalance", "log_date"), batch_id)
        through = (
            self.partial_sums.changes(spark, batch_id)
            .agg(F.max("closed_by_then"))
            .first()[0]
        )
        if through:
            self._close(spark, through)

    def finish(self, spark: SparkSession) -> None:
        """Publish all remaining open days. Call only after the stream has permanently stopped."""
        days = self.partial_sums.parts(spark)
        if days:
            with unsorted_writes(spark):
                self._close(spark, date.fromisoformat(days[-1]))
        self.published.recover(spark)

    def _closed_through(self, spark: SparkSession) -> date | None:
        self.published.recover(spark)
        return max(map(date.fromisoformat, self.published.loads(spark)), default=None)

    def _close(self, spark: SparkSession, through: date) -> None:
        last_closed = self._closed_through(spark)
        if last_closed and through <= last_closed:
            return
        days = map(date.fromisoformat, self.partial_sums.parts(spark))
        days_to_close = [
            str(day)
            for day in days
            if day <= through and (not last_closed or day > last_closed)
        ]
        totals_df = self.partial_sums.read(spark, days_to_close).filter(
            is_plausible("seconds")
        )
        self.published.append(
            totals_df.withColumnRenamed("seconds", "total_duration"), str(through)
        )
