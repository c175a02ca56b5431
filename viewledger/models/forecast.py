"""Forecast a month's viewing time from the preceding weeks.

The model is a weighted sum of a contract's recent daily averages. The weights are fitted
across all contracts on the month before the forecast month, using least absolute deviations
for robustness to outliers.
"""

from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from viewledger.functions.categories import total_seconds
from viewledger.models.linear import linear_model_sql, with_feature_vector
from viewledger.models.outcome import ModelResult
from viewledger.workspace import materialize

_LOOKBACK_DAYS = (7, 28, 56)
_RATE_COLUMNS = tuple(f"rate_{days}" for days in _LOOKBACK_DAYS)
_IRLS_ITERATIONS = 2

# Minimum absolute residual, in seconds per day, which caps the IRLS weights.
_RESIDUAL_FLOOR = 300


def _daily_rates_before(cutoff: date) -> Column:
    """Aggregate mean daily seconds over each lookback window before ``cutoff``.

    Null if the contract has no earlier rows. A new contract's windows begin on its first day.
    """
    age = f"datediff(DATE '{cutoff}', log_date)"
    rates = ", ".join(
        f"greatest(sum(if({age} >= 1 AND {age} <= {days}, seconds, 0)), 0)"
        f" / least(max({age}), {days}) AS {name}"
        for days, name in zip(_LOOKBACK_DAYS, _RATE_COLUMNS)
    )
    return expr(f"if(max({age}) >= 1, struct({rates}), NULL)")


def _fit(train: DataFrame) -> str:
    """Fit the daily ``label`` by iteratively reweighted least squares; return the model's SQL.

    Falls back to the 28-day average if there are no usable rows or the label is constant.
    """
    model_sql = "rate_28"
    train = train.filter(f"greatest({', '.join(_RATE_COLUMNS)}) > 0")
    if not train.agg(expr("min(label) < max(label)")).first()[0]:
        return model_sql
    train = with_feature_vector(train, _RATE_COLUMNS)
    regression = LinearRegression(fitIntercept=False, regParam=1.0, weightCol="weight")
    for _ in range(_IRLS_ITERATIONS):
        weight = expr(f"1 / greatest(abs(label - {model_sql}), {_RESIDUAL_FLOOR})")
        fitted = regression.fit(train.withColumn("weight", weight))
        model_sql = linear_model_sql(_RATE_COLUMNS, fitted.coefficients)
    return model_sql


def _next_month_start(day: date) -> date:
    return (day.replace(day=1) + timedelta(days=31)).replace(day=1)


def usage_forecast(daily: DataFrame, month: str | None = None) -> ModelResult:
    """Predict ``month`` (``yyyy-MM``) from earlier rows only, and measure the error.

    Defaults to the table's latest month, which backtests the model. For a future month, the
    actual seconds are 0 and the error metrics are not meaningful.
    """
    if month:
        start = date.fromisoformat(f"{month}-01")
    else:
        start = (daily.agg(F.max("log_date")).first()[0] or date.today()).replace(day=1)
    previous_start = (start - timedelta(days=1)).replace(day=1)
    end = _next_month_start(start)

    def sum_seconds(range_start: date, range_end: date) -> Column:
        in_range = f"log_date >= DATE '{range_start}' AND log_date < DATE '{range_end}'"
        return expr(f"sum(if({in_range}, seconds, 0))")

    contracts = materialize(
        daily.withColumn("seconds", total_seconds())
        .groupBy("contract")
        .agg(
            _daily_rates_before(previous_start).alias("earlier"),
            _daily_rates_before(start).alias("recent"),
            sum_seconds(previous_start, start).alias("previous_seconds"),
            sum_seconds(start, end).alias("actual_seconds"),
        )
        .filter("recent IS NOT NULL")
    )
    label = f"greatest(previous_seconds, 0) / {(start - previous_start).days} AS label"
    model_sql = _fit(
        contracts.filter("earlier IS NOT NULL").selectExpr("earlier.*", label)
    )
    predictions = contracts.select("*", "recent.*").selectExpr(
        "contract",
        f"'{start.isoformat()[:7]}' AS month",
        "previous_seconds",
        "actual_seconds",
        f"greatest({model_sql}, 0D) * {(end - start).days} AS predicted_seconds",
    )
    metrics = predictions.selectExpr(
        "count(*) AS contracts",
        "avg(abs(predicted_seconds - actual_seconds)) AS mean_absolute_error",
        "avg(abs(previous_seconds - actual_seconds)) AS error_of_repeating_last_month",
    )
    return ModelResult(predictions, metrics)
