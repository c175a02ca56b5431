"""Log feed metrics: hourly volume, arrival delays and duplicates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lit,
    struct,
    to_date,
    when,
)

from viewledger.functions.aggregates import safe_sum
from viewledger.functions.dates import truncate_to_hour
from viewledger.functions.missing import is_incomplete
from viewledger.operators.cleaning import filter_usable_records, with_category
from viewledger.operators.daily import DAY_KEY, is_plausible
from viewledger.schema import UNKNOWN_CATEGORY

# Deduplication sort key: the greatest version by these columns, in order, is the current one.
_VERSION_ORDER = ("received_at", "total_duration", "contract", "app_name", "file_name")


def compute_hourly_load(log: DataFrame, apps: DataFrame) -> DataFrame:
    """Aggregate records and seconds by arrival hour and category, for batch or streaming input.

    Records that cleaning would drop are reported under ``Missing`` and ``Error``.
    """
    category = when(is_incomplete(), "Missing").otherwise(
        coalesce("category", lit(UNKNOWN_CATEGORY))
    )
    return (
        with_category(log.filter("received_at IS NOT NULL"), apps)
        .groupBy(
            truncate_to_hour("received_at").alias("hour_start"),
            category.alias("category"),
        )
        .agg(
            count("*").alias("records"),
            safe_sum("coalesce(total_duration, 0)").alias("total_seconds"),
        )
    )


def current_versions(log: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``, keeping the last received row and counting its ``copies``.

    An existing ``copies`` column is summed, so results can be merged and deduplicated again.
    """
    copy_count = F.sum("copies") if "copies" in log.columns else count("*")
    return (
        log.groupBy("record_id")
        .agg(
            F.max(struct(*_VERSION_ORDER)).alias("current"), copy_count.alias("copies")
        )
        .select("record_id", "current.*", "copies")
    )


def compute_arrival_delays(records: DataFrame) -> DataFrame:
    """Count each day's records by arrival delay in days, with the cumulative share received.

    Records without ``received_at`` have a null delay and sort last.
    """
    day_window = Window.partitionBy("log_date")
    cumulative_count = F.sum("records").over(
        day_window.orderBy(asc_nulls_last("delay_days"))
    )
    delay_days = datediff(to_date("received_at"), "log_date")
    return (
        records.groupBy("log_date", delay_days.alias("delay_days"))
        .agg(count("*").alias("records"))
        .withColumn(
            "cumulative_share", cumulative_count / F.sum("records").over(day_window)
        )
    )


def resend_inflation(log: DataFrame, apps: DataFrame) -> DataFrame:
    """Compare the seconds loaded per day with and without deduplication.

    The surplus can be negative because a duplicate can push a sum out of the plausible range.
    """
    record_columns = ("file_name", "contract", "app_name", "total_duration")
    all_records = log.selectExpr(*record_columns, "false AS is_current")
    deduplicated_records = current_versions(log).selectExpr(
        *record_columns, "true AS is_current"
    )

    def sum_plausible(column: str) -> Column:
        return F.sum(when(is_plausible(column), col(column)).otherwise(0)).alias(column)

    return (
        filter_usable_records(all_records.union(deduplicated_records), apps)
        .groupBy(*DAY_KEY, "category")
        .agg(
            safe_sum("if(is_current, NULL, total_duration)").alias("loaded_seconds"),
            safe_sum("if(is_current, total_duration, NULL)").alias("current_seconds"),
        )
        .groupBy("log_date")
        .agg(sum_plausible("loaded_seconds"), sum_plausible("current_seconds"))
        .withColumn("surplus_seconds", expr("loaded_seconds - current_seconds"))
    )
