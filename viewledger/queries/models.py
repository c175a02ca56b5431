"""ML queries over the daily table. Holdout metrics are logged and stored as reports."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.models import churn, clusters, forecast, lookalikes, recommendation
from viewledger.plans.analysis import report_model_metrics
from viewledger.queries import inputs
from viewledger.sources import dataset


def lookalike_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each Low or Mid contract to a High one with nearly the same category mix."""
    return lookalikes.find_lookalikes(inputs.segments(spark, data_dir, wide=True))


def viewing_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contracts into five clusters by their share of viewing time per category."""
    return clusters.cluster_by_category_mix(
        inputs.load_lifetime_totals(spark, data_dir, wide=True)
    )


def rfm_learned_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the RFM metrics into three segments as a check on the fixed thresholds."""
    return clusters.cluster_by_rfm(inputs.load_contract_months(spark, data_dir))


def churn_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each contract's churn probability with a model trained on billing labels."""
    daily_df = dataset.daily_usage(spark, data_dir)
    labels_df = dataset.churn_labels(spark, data_dir)
    result = churn.predict_churn_risk(daily_df, labels_df)
    return report_model_metrics(result, inputs.create_warehouse(spark).reports, "churn")


def next_month_usage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each contract's viewing time in the latest month from the preceding months."""
    result = forecast.usage_forecast(dataset.daily_usage(spark, data_dir))
    return report_model_metrics(
        result, inputs.create_warehouse(spark).reports, "forecast"
    )


def category_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an unwatched category to each contract, evaluating on the latest month."""
    result = recommendation.recommend_categories(dataset.daily_usage(spark, data_dir))
    return report_model_metrics(
        result, inputs.create_warehouse(spark).reports, "recommendation"
    )
