"""Marketing campaign uplift, measured against control groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    nvl,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from viewledger.functions.aggregates import exact_sum
from viewledger.operators.calendar import latest_date
from viewledger.operators.daily import DAY_KEY
from viewledger.schema import DURATION_COLUMNS

MEASURES = ("seconds", "change", "churn")
_ARMS = ("contacted", "control")


def get_campaign_members(assignments: DataFrame) -> DataFrame:
    """Return one row per campaign and contract, with its ``start`` date and experiment ``arm``.

    A contract assigned to both ``contacted`` and ``control`` is labelled ``mixed``. Assignments
    containing nulls are dropped.
    """
    arm_sql = """CASE WHEN bool_and(in_control_group) THEN 'control'
                  WHEN bool_or(in_control_group) THEN 'mixed' ELSE 'contacted' END AS arm"""
    grouped = assignments.dropna().groupBy("campaign", "contract")
    return grouped.agg(F.min("sent_on").alias("start"), expr(arm_sql))


def _compare_arms(measure: str) -> list[Column]:
    """Return each arm's mean of a measure, the difference in means and its standard error."""
    arm_values = [when(col("arm") == arm, col(measure).cast("double")) for arm in _ARMS]
    contacted_mean, control_mean = map(avg, arm_values)
    variance = sum(try_divide(var_samp(value), count(value)) for value in arm_values)
    return [
        contacted_mean.alias(f"contacted_{measure}"),
        control_mean.alias(f"control_{measure}"),
        (contacted_mean - control_mean).alias(f"{measure}_uplift"),
        sqrt(variance).alias(f"{measure}_error"),
    ]


def compute_uplift(
    assignments: DataFrame, daily: DataFrame, labels: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compare each campaign's contacted members with its control group.

    The measures are ``seconds`` watched in the ``window_days`` after a member's start, the
    ``change`` from an equally long pre-period, and ``churn``. ``cut_short`` counts members for
    whom the daily table does not cover both periods. Durations are pre-aggregated by day to
    limit join skew: each contract contributes at most one row per date.
    """

    def sum_seconds_in_window(day_offset: Column) -> Column:
        return F.sum(
            when(day_offset.between(1, window_days), nvl("amount", lit(0))).otherwise(0)
        )

    daily_totals = daily.groupBy(*DAY_KEY).agg(
        exact_sum(*DURATION_COLUMNS).alias("amount")
    )
    days_since_start = datediff("log_date", "start")
    earliest_date = daily.agg(F.min("log_date")).scalar()
    has_full_coverage = col("start").between(
        earliest_date + window_days, latest_date(daily) - window_days
    )
    arm_counts = [
        expr(f"count_if(arm = '{arm}') AS {arm}_contracts") for arm in (*_ARMS, "mixed")
    ]
    return (
        get_campaign_members(assignments)
        .join(daily_totals, "contract", "left")
        .groupBy("contract", "campaign", "start", "arm")
        .agg(
            sum_seconds_in_window(days_since_start).alias("seconds"),
            (
                sum_seconds_in_window(days_since_start)
                - sum_seconds_in_window(-days_since_start)
            ).alias("change"),
        )
        .join(labels.withColumnRenamed("cancelled", "churn"), "contract", "left")
        .withColumn(
            "is_cut_short",
            (col("arm") != "mixed") & ~has_full_coverage.eqNullSafe(True),
        )
        .groupBy("campaign")
        .agg(
            *arm_counts,
            count_if("is_cut_short").alias("cut_short"),
            *[
                statistic
                for measure in MEASURES
                for statistic in _compare_arms(measure)
            ],
        )
    )
