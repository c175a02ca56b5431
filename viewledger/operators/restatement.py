"""Restatements caused by late-arriving data in months that were already reported."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, struct, trunc, when

from viewledger.functions.aggregates import count_distinct_small, exact_sum
from viewledger.functions.dates import month_label
from viewledger.functions.scores import DEFAULT_THRESHOLDS, RfmThresholds
from viewledger.operators.rfm import MEASURES, with_segment
from viewledger.schema import DURATION_COLUMNS, INACTIVE


def _conditional_rfm_measures(condition: str) -> Column:
    """Aggregate recency, frequency and monetary over the rows that match the SQL ``condition``."""
    matching_date = f"if({condition}, log_date, NULL)"
    return struct(
        expr(
            f"datediff(last_day(max({matching_date})), max({matching_date})) AS recency"
        ),
        count_distinct_small(expr(f"day({matching_date})")).alias("frequency"),
        exact_sum(
            *(f"if({condition}, {column}, NULL)" for column in DURATION_COLUMNS)
        ).alias("monetary"),
    )


def find_restated_segments(
    daily: DataFrame,
    cutoff_hours: int = 48,
    thresholds: RfmThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find the months and contracts whose current segment differs from the one at month close.

    A month closes ``cutoff_hours`` after its last day starts, and rows loaded from then on are late.
    Both segments come from one aggregation.
    """

    def score_measures(df: DataFrame, struct_column: str) -> DataFrame:
        flattened = df.withColumns(
            {name: col(f"{struct_column}.{name}") for name in MEASURES}
        )
        return with_segment(flattened, thresholds)

    cutoff_sql = (
        f"cast(last_day(log_date) AS timestamp_ntz) + INTERVAL {cutoff_hours} HOURS"
    )
    months_with_late_rows = (
        daily.withColumn("is_late", expr(f"loaded_at >= {cutoff_sql}"))
        .groupBy(trunc("log_date", "month").alias("month"), "contract")
        .agg(
            _conditional_rfm_measures("NOT is_late").alias("closing"),
            _conditional_rfm_measures("true").alias("today"),
            count_if("is_late").alias("late_rows"),
        )
        .filter("late_rows > 0")
    )
    closing_segment = when(col("frequency") > 0, col("segment")).otherwise(INACTIVE)
    scored_at_close = score_measures(months_with_late_rows, "closing").withColumn(
        "closing_segment", closing_segment
    )
    return (
        score_measures(scored_at_close, "today")
        .filter("closing_segment != segment")
        .select(
            month_label("month").alias("month"),
            "contract",
            "closing_segment",
            "segment",
            "late_rows",
            expr("today.frequency - closing.frequency AS late_days"),
            expr(
                "bigint(nvl(today.monetary, 0) - nvl(closing.monetary, 0)) AS late_seconds"
            ),
        )
    )
