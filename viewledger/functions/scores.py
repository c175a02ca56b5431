"""RFM thresholds that map recency, frequency and viewing time to scores and segments."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

MEAN_SCORE_SQL = "(r_score + f_score + m_score) / 3"


def _score_by_thresholds(
    metric: str, operator: str, thresholds: tuple[int, int]
) -> Column:
    top_threshold, mid_threshold = thresholds
    return expr(
        f"CASE WHEN {metric} {operator} {top_threshold} THEN 3 "
        f"WHEN {metric} {operator} {mid_threshold} THEN 2 ELSE 1 END"
    )


@dataclass(frozen=True)
class RfmThresholds:
    """Inclusive RFM thresholds, each given as a (top tier, middle tier) pair.

    The default viewing time thresholds are 60% and 30% of a 30-day month.
    """

    recency_days: tuple[int, int] = (5, 14)
    active_days: tuple[int, int] = (15, 6)
    viewing_seconds: tuple[int, int] = (1_555_200, 777_600)
    mean_score: tuple[float, float] = (2.0, 1.5)

    def r_score(self) -> Column:
        """Score the ``recency`` column: fewer days since the last viewing score higher."""
        return _score_by_thresholds("recency", "<=", self.recency_days)

    def f_score(self) -> Column:
        """Score the ``frequency`` column."""
        return _score_by_thresholds("frequency", ">=", self.active_days)

    def m_score(self, seconds_col: str = "monetary") -> Column:
        """Score a viewing time column; null scores 1."""
        return _score_by_thresholds(seconds_col, ">=", self.viewing_seconds)

    def scores(self, seconds_col: str = "monetary") -> dict[str, Column]:
        """Return the three score expressions, keyed by column name."""
        m_score = self.m_score(seconds_col)
        return {
            "r_score": self.r_score(),
            "f_score": self.f_score(),
            "m_score": m_score,
        }

    def segment(self) -> Column:
        """Assign Low, Mid or High based on the mean of the three score columns."""
        high_threshold, mid_threshold = self.mean_score
        return expr(
            f"CASE WHEN {MEAN_SCORE_SQL} >= {high_threshold} THEN 'High' "
            f"WHEN {MEAN_SCORE_SQL} >= {mid_threshold} THEN 'Mid' ELSE 'Low' END"
        )


DEFAULT_THRESHOLDS = RfmThresholds()
