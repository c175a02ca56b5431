"""Audience analysis: category association rules, time rollups and taste changes."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    explode,
    expr,
    get,
    inline_outer,
    lit,
    trunc,
)

from viewledger.functions.categories import taste_bitmask, decode_taste_bitmask
from viewledger.functions.dates import WEEKDAYS, month_label
from viewledger.operators.lifecycle import adjacent_month_value
from viewledger.operators.monthly import MONTH_KEY
from viewledger.operators.reshape import to_long
from viewledger.schema import ALL, CATEGORIES, DURATION_COLUMNS

_CATEGORY_BITS = {category: 1 << index for index, category in enumerate(CATEGORIES)}


def taste_changes(baskets: DataFrame) -> DataFrame:
    """Find month-over-month taste changes per contract, with the categories gained and lost."""
    mask_exprs = {
        "previous_taste": "earlier",
        "taste": "now",
        "gained": "now & ~earlier",
        "lost": "earlier & ~now",
    }
    return (
        baskets.withColumnRenamed("watched", "now")
        .withColumn("earlier", adjacent_month_value("now", -1))
        .filter("now != earlier")
        .select(
            *MONTH_KEY,
            *[
                decode_taste_bitmask(mask).alias(name)
                for name, mask in mask_exprs.items()
            ],
        )
    )


def mine_association_rules(baskets: DataFrame) -> DataFrame:
    """Mine category association rules from the output of ``monthly.build_monthly_baskets``.

    Five categories give only 32 taste bitmasks and 75 rules, so baskets are counted per bitmask
    and every rule is evaluated exactly on those counts.
    """
    rules = [
        f"'{'-'.join(antecedent)}', '{consequent}', {sum(map(_CATEGORY_BITS.get, antecedent))}, {_CATEGORY_BITS[consequent]}"
        for size in range(1, len(CATEGORIES))
        for antecedent in combinations(CATEGORIES, size)
        for consequent in CATEGORIES
        if consequent not in antecedent
    ]

    def count_containing(mask: str) -> str:
        return f"sum(if(taste & ({mask}) = ({mask}), size, 0))"

    joint_count = count_containing("given_bits | then_bit")
    confidence = f"try_divide({joint_count}, {count_containing('given_bits')})"
    return (
        baskets.groupBy(col("watched").alias("taste"))
        .agg(count("*").alias("size"))
        .selectExpr(
            "*",
            f"stack({len(rules)}, {', '.join(rules)}) "
            "AS (antecedent, consequent, given_bits, then_bit)",
        )
        .groupBy("antecedent", "consequent")
        .agg(
            expr(f"{joint_count} AS baskets"),
            expr(f"{joint_count} / sum(size) AS support"),
            expr(f"{confidence} AS confidence"),
            expr(
                f"try_divide({confidence}, {count_containing('then_bit')} / sum(size)) AS lift"
            ),
        )
        .filter("baskets > 0")
    )


def _build_audience_cube(daily: DataFrame) -> DataFrame:
    """Compute exact distinct contract counts by month, weekday and category, with all subtotals.

    Activity is encoded as a bitmap with one bit per (weekday, category) pair. This shuffles one
    value per contract and month, whereas a distinct count over a cube would shuffle eight rows
    per duration.
    """
    bits_per_day = len(CATEGORIES)
    day_bits = {day: 1 << (bits_per_day * index) for index, day in enumerate(WEEKDAYS)}
    day_masks = {**day_bits, ALL: sum(day_bits.values())}
    category_masks = {**_CATEGORY_BITS, ALL: sum(_CATEGORY_BITS.values())}
    cells_sql = ", ".join(
        f"struct('{day}' AS weekday, '{category}' AS category, "
        f"count_if(seen & {day_masks[day] * category_masks[category]}L != 0) AS contracts)"
        for day in day_masks
        for category in category_masks
    )
    return (
        daily.withColumn("taste", taste_bitmask())
        .groupBy(trunc("log_date", "month").alias("month"), "contract")
        .agg(
            expr(
                f"bit_or(shiftleft(bigint(taste), {bits_per_day} * weekday(log_date))) AS seen"
            )
        )
        .withColumn("month", explode(array(month_label("month"), lit(ALL))))
        .groupBy(*MONTH_KEY)
        .agg(bit_or("seen").alias("seen"))
        .groupBy("month")
        .agg(expr(f"array({cells_sql}) AS cells"))
        .select("month", inline_outer("cells"))
    )


def build_time_rollup(daily: DataFrame) -> DataFrame:
    """Aggregate seconds and distinct contracts by month, weekday and category, with all subtotals."""
    dimensions = ["month", "weekday", "category"]
    daily_totals = daily.groupBy("log_date").agg(
        *[F.sum(name).alias(name) for name in DURATION_COLUMNS]
    )
    weekday = get(lit(list(WEEKDAYS)), F.weekday("log_date"))
    duration_cube = (
        to_long(daily_totals, ["log_date"])
        .filter("total_duration IS NOT NULL")
        .withColumns({"month": month_label("log_date"), "weekday": weekday})
        .cube(*dimensions)
        .agg(F.sum("total_duration").alias("total_seconds"))
        .na.fill(ALL, dimensions)
    )
    return duration_cube.join(_build_audience_cube(daily), dimensions).withColumn(
        "seconds_per_contract", expr("total_seconds / contracts")
    )
