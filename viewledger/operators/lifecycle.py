"""Contract lifecycle analysis: segment transitions over time.

Window functions and collected lists operate on monthly aggregates, so their size per contract is
bounded by the number of months regardless of its row count in the daily table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    isnotnull,
    last_day,
    lead,
    least,
    lit,
    to_date,
    when,
)

from viewledger.functions.categories import favourite_category, taste
from viewledger.functions.dates import month_index, shift_month
from viewledger.functions.scores import DEFAULT_THRESHOLDS, RfmThresholds
from viewledger.operators.calendar import latest_date
from viewledger.operators.monthly import contract_months
from viewledger.operators.rfm import with_segment
from viewledger.schema import DURATION_COLUMNS, INACTIVE, SEGMENTS
from viewledger.workspace import materialize

STATES = (*SEGMENTS, INACTIVE)


def adjacent_month_value(value: Column | str, offset: int) -> Column:
    """Return a contract's value in the next (1) or previous (-1) calendar month, or null if absent."""
    contract_window = Window.partitionBy("contract").orderBy("month")
    is_adjacent = lead("month", offset).over(contract_window) == shift_month(
        "month", offset
    )
    return when(is_adjacent, lead(value, offset).over(contract_window))


def _adjacent_state(offset: int) -> Column:
    return coalesce(adjacent_month_value("segment", offset), lit(INACTIVE))


def _count_transitions(daily: DataFrame, limits: RfmThresholds) -> DataFrame:
    """Count transitions into each active month and from active months to Inactive.

    Includes the entries in the table's first month and the exits after its last month.
    """
    transitions_sql = f"""inline(array(
        struct(month, previous AS from_segment, segment AS to_segment),
        if(following = '{INACTIVE}',
           struct(next_month AS month, segment AS from_segment, following AS to_segment), NULL)))"""
    return (
        with_segment(contract_months(daily), limits)
        .withColumns({"previous": _adjacent_state(-1), "following": _adjacent_state(1)})
        .withColumn("next_month", shift_month("month", 1))
        .selectExpr(transitions_sql)
        .filter("month IS NOT NULL")
        .groupBy("month", "from_segment", "to_segment")
        .agg(count("*").alias("contracts"))
    )


def compute_segment_migration(
    daily: DataFrame, limits: RfmThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count month-over-month segment transitions, including those to and from Inactive."""
    counts = materialize(_count_transitions(daily, limits))
    min_month, max_month = (
        counts.agg(agg_func("month")).scalar() for agg_func in (F.min, F.max)
    )
    observed_counts = counts.filter(
        (col("month") > min_month) & (col("month") < max_month)
    )
    source_window = Window.partitionBy("month", "from_segment")
    return observed_counts.withColumn(
        "share", col("contracts") / F.sum("contracts").over(source_window)
    )


def project_segment_sizes(
    daily: DataFrame, steps: int = 12, limits: RfmThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Project segment sizes with a Markov chain estimated from historical transitions.

    After its first active month, a contract is Inactive in every month without activity.
    """
    contract_window = Window.partitionBy("contract").orderBy("month")
    next_active_index = lead("number").over(contract_window)
    monthly_states = (
        with_segment(contract_months(daily), limits)
        .withColumns(
            {"number": month_index("month"), "latest_date": latest_date(daily)}
        )
        .withColumn("latest", month_index("latest_date"))
        .select(
            "segment",
            expr("number = latest AS is_latest"),
            _adjacent_state(1).alias("following"),
            (
                coalesce(next_active_index, expr("latest + 1")) - expr("number + 1")
            ).alias("silent_months"),
            lead("segment").over(contract_window).alias("resumes"),
        )
    )
    # Each active month emits its own transition and those of the inactive months that follow it.
    # A null target marks the contract's state in the latest month.
    transitions_sql = f"""stack(3,
        segment, if(is_latest, NULL, following), 1,
        '{INACTIVE}', '{INACTIVE}', greatest(silent_months - 1, 0),
        '{INACTIVE}', resumes, least(silent_months, 1)) AS (origin, target, moves)"""
    counts = (
        monthly_states.selectExpr(transitions_sql)
        .groupBy("origin", "target")
        .agg(F.sum("moves").alias("moves"))
    )
    return _run_markov_chain(counts, steps)


def _run_markov_chain(transition_counts: DataFrame, steps: int) -> DataFrame:
    """Project the latest month's segment sizes using transition counts (at most 20 rows)."""

    def sum_transitions(condition: str) -> str:
        return f"double(sum(if({condition}, moves, 0)))"

    def transition_probability(origin: str, target: str) -> str:
        pair_count = sum_transitions(f"origin = '{origin}' AND target = '{target}'")
        origin_count = sum_transitions(f"origin = '{origin}' AND target IS NOT NULL")
        return f"coalesce(try_divide({pair_count}, {origin_count}), {int(origin == target)})"

    def to_sql_array(items) -> str:
        return f"array({', '.join(items)})"

    initial_sizes = to_sql_array(
        sum_transitions(f"origin = '{state}' AND target IS NULL") for state in STATES
    )
    transition_matrix = to_sql_array(
        to_sql_array(transition_probability(origin, target) for origin in STATES)
        for target in STATES
    )
    dot_product = " + ".join(
        f"sizes[{index}] * rates[{index}]" for index in range(len(STATES))
    )
    projected_sizes = f"""aggregate(array_repeat(0, step), start,
                          (sizes, unused) -> transform(inflows, rates -> {dot_product}))"""
    state_names = to_sql_array(f"'{state}'" for state in STATES)
    return (
        transition_counts.agg(
            expr(f"{initial_sizes} AS start"), expr(f"{transition_matrix} AS inflows")
        )
        .filter("start[0] IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {steps})) AS step")
        .selectExpr(
            "step",
            f"explode(map_from_arrays({state_names}, {projected_sizes})) AS (segment, expected_contracts)",
        )
    )


def find_win_back_contracts(
    daily: DataFrame, limits: RfmThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find contracts that dropped from High to Low or Inactive in consecutive months."""
    return (
        with_segment(contract_months(daily), limits)
        .withColumn("favourite", favourite_category())
        .withColumns(
            {
                "following": _adjacent_state(1),
                "next_seconds": adjacent_month_value("monetary", 1),
            }
        )
        .filter(f"segment = 'High' AND following IN ('Low', '{INACTIVE}')")
        .filter(last_day(to_date("month")) < latest_date(daily))
        .withColumn("month", shift_month("month", 1))
        .selectExpr(
            "month",
            "contract",
            "following AS segment",
            "coalesce(monetary, 0) AS previous_seconds",
            "coalesce(next_seconds, 0) AS current_seconds",
            "favourite",
        )
    )


def profiles(daily: DataFrame, limits: RfmThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Return one row per contract with its activity, viewing time, taste and segment history."""
    is_current = last_day("last_date") >= latest_date(daily)
    return (
        with_segment(contract_months(daily), limits)
        .groupBy("contract")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            expr("int(sum(frequency)) AS active_days"),
            expr("coalesce(sum(monetary), 0) AS total_seconds"),
            expr("sort_array(collect_list(struct(month, segment))).segment AS path"),
            *[F.max(column).alias(column) for column in DURATION_COLUMNS],
        )
        .withColumns(
            {
                "taste": taste(),
                "segment_path": array_join("path", ">"),
                "current_segment": when(is_current, element_at("path", -1)).otherwise(
                    INACTIVE
                ),
            }
        )
        .drop("path", *DURATION_COLUMNS)
    )


def compute_churn_by_segment(
    contract_profiles: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute the churn rate of labelled contracts per current segment."""
    return (
        contract_profiles.join(labels.filter("cancelled IS NOT NULL"), "contract")
        .groupBy(col("current_segment").alias("segment"))
        .agg(count("*").alias("contracts"), count_if("cancelled").alias("cancelled"))
        .withColumn("churn_rate", expr("cancelled / contracts"))
    )


def merge_periods(periods: DataFrame, segments: DataFrame, month: str) -> DataFrame:
    """Merge one month's segments into SCD Type 2 periods, extending, closing or opening them.

    Any earlier merge of the same month is rolled back first, so re-merging the latest month is
    idempotent, or applies corrections if its segments have changed.
    """
    current_month = lit(month)
    previous_month = shift_month(current_month, -1)
    prior_periods = periods.filter(col("from_month") < month).select(
        "contract",
        "segment",
        "from_month",
        least("to_month", previous_month).alias("to_month"),
    )
    current_segments = segments.filter(col("month") == month).select(
        "contract",
        "segment",
        previous_month.alias("to_month"),
        lit(True).alias("is_current"),
    )
    return (
        prior_periods.join(
            current_segments, ["contract", "segment", "to_month"], "full"
        )
        .select(
            "contract",
            coalesce("from_month", current_month).alias("from_month"),
            when(col("is_current"), current_month)
            .otherwise(col("to_month"))
            .alias("to_month"),
            "segment",
            isnotnull("is_current").alias("is_current"),
        )
        .withColumn("months", month_index("to_month") - month_index("from_month") + 1)
    )
