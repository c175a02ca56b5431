"""Compute a contract's category mix: the share of its viewing time in each category."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from viewledger.schema import CATEGORIES, DURATION_COLUMNS

SHARE_COLUMNS = tuple(f"{category.lower()}_share" for category in CATEGORIES)


def with_category_shares(totals: DataFrame) -> DataFrame:
    """Add five share columns that sum to 1, treating null and negative totals as 0.

    Rows without any positive total have undefined shares and are dropped.
    """
    durations = [f"double(greatest({column}, 0))" for column in DURATION_COLUMNS]
    total_sql = " + ".join(durations)
    shares = {
        share: expr(f"{duration} / ({total_sql})")
        for share, duration in zip(SHARE_COLUMNS, durations)
    }
    return totals.filter(f"{total_sql} > 0").withColumns(shares)
