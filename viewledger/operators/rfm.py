"""Recency, frequency and monetary (RFM) scores, with viewing time as the monetary value.

The input is ``monthly.contract_months``. All three measures come from that one aggregation,
so scoring needs no window and no join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from viewledger.functions.scores import (
    DEFAULT_THRESHOLDS,
    MEAN_SCORE_SQL,
    RfmThresholds,
)
from viewledger.operators.monthly import MONTH_KEY
from viewledger.operators.ranking import QUARTILES, discrete_quartiles, count_values
from viewledger.workspace import materialize

MEASURES = ("recency", "frequency", "monetary")
SCORE_COLUMNS = ("r_score", "f_score", "m_score")


def score_recency(
    contract_months: DataFrame, thresholds: RfmThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each contract's monthly recency and its score."""
    return contract_months.select(
        *MONTH_KEY, "recency", thresholds.r_score().alias("r_score")
    )


def score_frequency(
    contract_months: DataFrame, thresholds: RfmThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each contract's monthly number of active days and its score."""
    return contract_months.select(
        *MONTH_KEY, "frequency", thresholds.f_score().alias("f_score")
    )


def score_monetary(
    contract_months: DataFrame, thresholds: RfmThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each contract's monthly viewing time and its score."""
    return contract_months.select(
        *MONTH_KEY, "monetary", thresholds.m_score().alias("m_score")
    )


def with_segment(
    measures: DataFrame, thresholds: RfmThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the three scores and the ``segment`` to rows that hold the three measures."""
    monetary_column = (
        "wide_monetary" if "wide_monetary" in measures.columns else "monetary"
    )
    return measures.withColumns(thresholds.scores(monetary_column)).withColumn(
        "segment", thresholds.segment()
    )


def format_rfm_table(segments: DataFrame) -> DataFrame:
    """Format scored months with their RFM cell, such as ``3,2,1``, and mean score as strings."""
    return segments.selectExpr(
        *MONTH_KEY,
        *MEASURES,
        *SCORE_COLUMNS,
        f"concat_ws(',', {', '.join(SCORE_COLUMNS)}) AS rfm_cell",
        f"format_number({MEAN_SCORE_SQL}, 2) AS rfm_score",
        "segment",
    )


def select_rfm_measures(contract_months: DataFrame) -> DataFrame:
    """Select the key and the three measures, filling a null ``monetary`` with zero."""
    return contract_months.select(*MONTH_KEY, *MEASURES).na.fill(0, ["monetary"])


def score_by_quartile(contract_months: DataFrame) -> DataFrame:
    """Score each measure from 1 to 4 by the exact quartiles of its own month."""
    measures = materialize(select_rfm_measures(contract_months))
    group = ("month", "measure")
    long_measures = measures.unpivot("month", list(MEASURES), "measure", "amount")
    quartiles = discrete_quartiles(
        materialize(count_values(long_measures, group, "amount")), group
    )
    cut_points = quartiles.groupBy("month").agg(
        *[
            expr(
                f"max(if(measure = '{measure}', {quartile}, NULL)) AS {measure}_{quartile}"
            )
            for measure in MEASURES
            for quartile in QUARTILES
        ]
    )

    def count_exceeded_quartiles_sql(measure: str) -> str:
        return " + ".join(
            f"int({measure} > {measure}_{quartile})" for quartile in QUARTILES
        )

    # Safe to broadcast: one row per calendar month.
    return measures.join(broadcast(cut_points), "month").selectExpr(
        *MONTH_KEY,
        *MEASURES,
        f"4 - ({count_exceeded_quartiles_sql('recency')}) AS r_score",
        f"1 + {count_exceeded_quartiles_sql('frequency')} AS f_score",
        f"1 + {count_exceeded_quartiles_sql('monetary')} AS m_score",
    )
