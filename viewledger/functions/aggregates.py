"""Aggregates with fixed-width buffers that support partial aggregation before the shuffle.

The sum helpers take SQL strings because dozens of them are generated, and parsing one string
needs far fewer Py4J calls than building the equivalent tree of ``Column`` operators.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bit_or, call_function, coalesce, expr, lit

_WORD_BASE = 2**32
_FIXED_POINT_SCALE = 2**40


def _high_low_sums_sql(*values: str) -> tuple[str, str]:
    def build_word_sum_sql(operator: str) -> str:
        word_exprs = [f"({value}) {operator} {_WORD_BASE}" for value in values]
        if len(word_exprs) == 1:
            return f"sum({word_exprs[0]})"
        row_sum_sql = " + ".join(
            f"coalesce({word_expr}, 0)" for word_expr in word_exprs
        )
        return f"sum(if(coalesce({', '.join(values)}) IS NULL, NULL, {row_sum_sql}))"

    return build_word_sum_sql("div"), build_word_sum_sql("%")


def _exact_sum_sql(*values: str) -> str:
    high_sum, low_sum = _high_low_sums_sql(*values)
    return f"cast(cast({high_sum} AS decimal(20, 0)) * {_WORD_BASE} + {low_sum} AS decimal(38, 0))"


def exact_sum(*values: str) -> Column:
    """Return the exact decimal sum of one or more bigint columns, or null if all values are null.

    A plain sum fails the job when extreme values overflow it, and a decimal sum is
    several times slower. The high and low 32-bit words are therefore summed separately as
    integers and combined once per group.
    """
    return expr(_exact_sum_sql(*values))


def safe_sum(value: str) -> Column:
    """Sum like ``exact_sum``, but return a bigint, or null on overflow."""
    high_sum, low_sum = _high_low_sums_sql(value)
    return expr(
        f"if({high_sum} = 0, {low_sum}, try_cast({_exact_sum_sql(value)} AS bigint))"
    )


def repeatable_mean(value: str) -> Column:
    """Return a deterministic mean of doubles below eight million in magnitude, to 12 decimals.

    Values are summed in fixed point, so the result is independent of row order and partitioning.
    """
    scaled_sum_sql = _exact_sum_sql(f"cast(({value}) * {_FIXED_POINT_SCALE} AS bigint)")
    return expr(f"cast({scaled_sum_sql} AS double) / {_FIXED_POINT_SCALE} / count(*)")


def count_distinct_small(value: Column) -> Column:
    """Count distinct integers in the range 0 through 63, ignoring nulls.

    Using a bitmask avoids the second shuffle that ``count_distinct`` needs.
    """
    bitmask = call_function("shiftleft", expr("1L"), value)
    return coalesce(bit_count(bit_or(bitmask)), lit(0))
