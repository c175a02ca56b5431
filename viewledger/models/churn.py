"""Predict each contract's churn risk with logistic regression on its recent viewing."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr, isnull, lit, log1p, substring, when

from viewledger.functions.aggregates import count_distinct_small
from viewledger.functions.categories import taste_bitmask
from viewledger.models.linear import linear_model_sql, with_feature_vector
from viewledger.models.outcome import ModelResult
from viewledger.operators.calendar import latest_date
from viewledger.schema import DURATION_COLUMNS
from viewledger.sources.frames import create_small_df
from viewledger.workspace import materialize

# Labelled contracts whose id ends in one of these characters are held out for testing.
TEST_SPLIT_SUFFIXES = ("0", "1", "2")

# Half-open [start, end) windows, in days before the table's latest date.
_LOOKBACK_WINDOWS = ((0, 7), (7, 14), (14, 28), (28, 56), (56, 112))
_METRICS_SCHEMA = (
    "trained_on bigint, test_cancelled bigint, test_stayed bigint, test_auc double"
)


def build_viewing_features(daily: DataFrame) -> DataFrame:
    """Compute each contract's recency, tenure, category count, and days and hours per window.

    All features are log-transformed, so a linear model can express the ratio between two
    windows, which captures declining usage.
    """
    seconds_sql = " + ".join(
        f"double(coalesce({name}, 0))" for name in DURATION_COLUMNS
    )
    window_features = []
    for start, end in _LOOKBACK_WINDOWS:
        in_window = f"age >= {start} AND age < {end}"
        active_days = count_distinct_small(
            expr(f"if({in_window}, age - {start}, NULL)")
        )
        window_features += [
            log1p(active_days).alias(f"days_{end}"),
            expr(f"log1p(sum(if({in_window}, seconds, 0)) / 3600) AS hours_{end}"),
        ]
    return (
        daily.select(
            "contract",
            datediff(latest_date(daily), "log_date").alias("age"),
            expr(f"greatest({seconds_sql}, 0) AS seconds"),
            taste_bitmask().alias("taste"),
        )
        .groupBy("contract")
        .agg(
            expr("log1p(min(age)) AS silence"),
            expr("log1p(max(age)) AS tenure"),
            expr("log1p(bit_count(bit_or(taste))) AS breadth"),
            *window_features,
        )
    )


def predict_churn_risk(
    daily: DataFrame, labels: DataFrame, regularization: float = 0.01
) -> ModelResult:
    """Fit on the train split, score every contract, and compute AUC on the test split."""
    features = build_viewing_features(daily)
    feature_names = features.columns[1:]
    split = (
        when(isnull("cancelled"), "unlabelled")
        .when(substring("contract", -1, 1).isin(*TEST_SPLIT_SUFFIXES), "test")
        .otherwise("train")
    )
    contracts = materialize(
        features.join(labels, "contract", "left").withColumn("split", split)
    )
    counts = contracts.selectExpr(
        "count_if(split = 'train') AS trained_on",
        "count_if(split = 'train' AND cancelled) AS train_cancelled",
        "count_if(split = 'test' AND cancelled) AS test_cancelled",
        "count_if(split = 'test' AND NOT cancelled) AS test_stayed",
    ).first()

    if 0 < counts.train_cancelled < counts.trained_on:
        train = contracts.filter("split = 'train'").selectExpr(
            *feature_names, "double(cancelled) AS label"
        )
        model = LogisticRegression(regParam=regularization).fit(
            with_feature_vector(train, feature_names)
        )
        risk = expr(
            f"1 / (1 + exp(-{linear_model_sql(feature_names, model.coefficients, model.intercept)}))"
        )
    else:
        # Fitting needs examples of both classes, so fall back to a Laplace-smoothed base rate.
        risk = lit((counts.train_cancelled + 1) / (counts.trained_on + 2))
    scored = contracts.select("contract", "split", "cancelled", risk.alias("risk"))

    auc = None
    if counts.test_cancelled and counts.test_stayed:
        test = scored.filter("split = 'test'").selectExpr(
            "risk", "double(cancelled) AS label"
        )
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="risk", numBins=0
        ).evaluate(test)
    metrics = (counts.trained_on, counts.test_cancelled, counts.test_stayed, auc)
    return ModelResult(
        scored, create_small_df(daily.sparkSession, [metrics], _METRICS_SCHEMA)
    )
