"""Check clusters and lookalikes against brute-force references, and predictions on held-out data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tests.builders import make_daily_df, daily_row
from tests.comparison import assert_rows_equal, to_multiset, run_sql, fetch_sql_rows
from viewledger.models import churn, clusters, forecast, lookalikes, recommendation
from viewledger.models.nearest import find_nearest_targets
from viewledger.operators.monthly import contract_months
from viewledger.operators.rfm import MEASURES
from viewledger.queries import inputs, models
from viewledger.queries import shared_sql as sql
from viewledger.schema import CATEGORIES, DURATION_COLUMNS
from viewledger.sources import dataset

LATEST_MONTH_SQL = "(SELECT date_trunc('month', max(log_date)) FROM daily_usage)"


def pairwise_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - targets[None], axis=2)


def compute_category_shares(totals_pdf: pd.DataFrame) -> np.ndarray:
    seconds = totals_pdf[list(DURATION_COLUMNS)].fillna(0).clip(lower=0).to_numpy(float)
    return seconds / seconds.sum(axis=1, keepdims=True)


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def reference_kmeans(
    points: np.ndarray, labels: np.ndarray, iterations: int
) -> np.ndarray:
    for _ in range(iterations if len(points) else 0):
        labels = np.unique(labels)[
            pairwise_distances(points, compute_centroids(points, labels)).argmin(axis=1)
        ]
    return labels


def perturb_latest_month(daily_df):
    """Overwrite the durations in the sample data's latest month with a constant."""
    return daily_df.withColumns(
        {
            name: expr(f"if(log_date >= '2022-04-01', 999, {name})")
            for name in DURATION_COLUMNS
        }
    )


def test_viewing_mix_clusters_match_reference_kmeans(spark, data_dir):
    lifetime_sql = f"SELECT contract, {sql.DURATION_SUMS} FROM daily_usage GROUP BY ALL"
    positive_totals_sql = (
        f"FROM ({lifetime_sql}) WHERE greatest({sql.DURATION_COLUMNS}) > 0"
    )
    totals_pdf = run_sql(positive_totals_sql, data_dir).to_pandas()
    initial_labels = compute_category_shares(totals_pdf).argmax(axis=1)
    final_labels = reference_kmeans(
        compute_category_shares(totals_pdf), initial_labels, 20
    )
    expected = [
        (contract, CATEGORIES[final], np.sum(final_labels == final), final != initial)
        for contract, initial, final in zip(
            totals_pdf.contract, initial_labels, final_labels
        )
    ]
    assert_rows_equal(models.viewing_mix_clusters(spark, data_dir), expected)


def test_rfm_cluster_inertia_is_close_to_best_random_restart(spark, data_dir):
    measures_sql = f"""WITH {sql.SEGMENT_CTES}
        SELECT month, contract, recency, frequency, coalesce(monetary, 0) FROM measures"""
    clusters_df = models.rfm_learned_clusters(spark, data_dir)
    assert_rows_equal(
        clusters_df.drop("cluster"), fetch_sql_rows(measures_sql, data_dir)
    )
    clusters_pdf = clusters_df.toArrow().to_pandas()
    if clusters_pdf.empty:
        return
    points, labels = (
        clusters_pdf[list(MEASURES)].to_numpy(float),
        clusters_pdf.cluster.to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def inertia(labels: np.ndarray) -> float:
        assigned_centroids = compute_centroids(points, labels)[
            np.unique(labels, return_inverse=True)[1]
        ]
        return ((points - assigned_centroids) ** 2).sum()

    rng = np.random.default_rng(1)
    random_inits = [
        pairwise_distances(points, rng.choice(points, 3)).argmin(axis=1)
        for _ in range(40)
    ]
    assert inertia(labels) <= 1.02 * min(
        inertia(reference_kmeans(points, init, 40)) for init in random_inits
    )
    assert np.mean(reference_kmeans(points, labels, 1) == labels) >= 0.99
    assert list(
        clusters_pdf.groupby("cluster").monetary.mean().sort_values().index
    ) == [1, 2, 3]


@pytest.mark.parametrize(
    ("seconds", "expected"),
    [([5, 5], [1, 1]), ([5, 9, 5], [1, 2, 1]), ([1, 2, 10**9], [1, 2, 3])],
)
def test_small_input_gets_one_cluster_per_distinct_point(spark, seconds, expected):
    rows = [
        daily_row(f"C{i}", "2022-04-01", tv=value) for i, value in enumerate(seconds)
    ]
    clusters_df = clusters.cluster_by_rfm(contract_months(make_daily_df(spark, rows)))
    assert_rows_equal(
        clusters_df.select("monetary", "cluster"), list(zip(seconds, expected))
    )


def test_rfm_clusters_do_not_depend_on_partitioning(spark, data_dirs):
    months_df = inputs.load_contract_months(spark, data_dirs["sample"])
    assert to_multiset(clusters.cluster_by_rfm(months_df)) == to_multiset(
        clusters.cluster_by_rfm(months_df.repartition(7))
    )


def assert_close_lookalikes(matches, data_dir):
    positive_totals_sql = f"""WITH {sql.STATISTICS_CTES}, {sql.SEGMENT_CTES}
        FROM totals JOIN segments USING (month, contract)
        WHERE greatest({sql.DURATION_COLUMNS}) > 0"""
    totals_pdf = run_sql(positive_totals_sql, data_dir).to_pandas()
    shares = dict(
        zip(
            zip(totals_pdf.month, totals_pdf.contract, totals_pdf.segment),
            compute_category_shares(totals_pdf),
        )
    )
    high_by_month = totals_pdf.query("segment == 'High'").groupby("month")
    high_shares = {
        month: compute_category_shares(month_pdf) for month, month_pdf in high_by_month
    }
    query_keys = [key for key in shares if key[0] in high_shares and key[2] != "High"]
    assert Counter(row[:3] for row in matches) == Counter(query_keys)
    for row in matches:
        query_shares = shares[row[:3]]
        match_shares = shares[row.month, row.lookalike, "High"]
        assert row.distance == pytest.approx(
            np.linalg.norm(query_shares - match_shares), abs=1e-12
        )
        assert (
            row.distance
            <= pairwise_distances(query_shares[None], high_shares[row.month]).min()
            + 0.05
        )


def test_lookalikes_are_approximate_nearest_neighbors(spark, data_dir):
    assert_close_lookalikes(
        models.lookalike_contracts(spark, data_dir).collect(), data_dir
    )


def test_lookalikes_stay_accurate_with_many_shards(spark, data_dirs):
    segments_df = inputs.segments(spark, data_dirs["sample"])
    matches_df = lookalikes.find_lookalikes(segments_df, seekers_per_task=40)
    assert_close_lookalikes(matches_df.collect(), data_dirs["sample"])


def test_month_without_high_contracts_has_no_lookalikes(spark, data_dirs):
    segments_df = inputs.segments(spark, data_dirs["odd"]).where("segment != 'High'")
    assert_rows_equal(lookalikes.find_lookalikes(segments_df), [])


def test_find_nearest_targets_matches_brute_force():
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.dirichlet([0.3] * 5, 1500), np.tile(np.eye(5)[0], (800, 1))]
    )
    targets = rng.dirichlet([0.5] * 5, 900)
    assert (
        find_nearest_targets(points, targets)
        == pairwise_distances(points, targets).argmin(axis=1)
    ).all()


def test_every_contract_gets_a_split_and_churn_risk(spark, data_dir):
    splits_sql = """SELECT DISTINCT contract, CASE WHEN cancelled IS NULL THEN 'unlabelled'
        WHEN right(contract, 1) IN ('0', '1', '2') THEN 'test' ELSE 'train' END, cancelled, true
        FROM daily_usage LEFT JOIN churn_labels USING (contract)"""
    scored_df = models.churn_risk_model(spark, data_dir)
    assert_rows_equal(
        scored_df.withColumn("risk", col("risk").between(0, 1)),
        fetch_sql_rows(splits_sql, data_dir),
    )


def test_churn_model_meets_auc_threshold_on_test_split(spark, large_data_dir):
    labels_df = dataset.churn_labels(spark, large_data_dir)
    result = churn.predict_churn_risk(
        dataset.daily_usage(spark, large_data_dir), labels_df
    )
    test_pdf = result.predictions.where("split = 'test'").toArrow().to_pandas()
    risk_diffs = np.subtract.outer(
        test_pdf.risk[test_pdf.cancelled].values,
        test_pdf.risk[~test_pdf.cancelled].values,
    )
    auc = (np.sign(risk_diffs).mean() + 1) / 2
    assert auc >= 0.75
    assert result.quality.first().test_auc == pytest.approx(auc, abs=1e-3)


def test_held_out_labels_do_not_leak_into_churn_risk(spark, data_dirs):
    daily_df = dataset.daily_usage(spark, data_dirs["sample"])
    labels_df = dataset.churn_labels(spark, data_dirs["sample"])
    flipped_df = labels_df.withColumn(
        "cancelled", expr("cancelled != (contract RLIKE '[012]$')")
    )
    baseline_df, perturbed_df = (
        churn.predict_churn_risk(daily_df, df).predictions
        for df in (labels_df, flipped_df)
    )
    assert to_multiset(baseline_df.select("contract", "risk")) == to_multiset(
        perturbed_df.select("contract", "risk")
    )


def test_every_contract_with_history_gets_a_forecast(spark, data_dir):
    expected_sql = f"""
        WITH aged AS (
            SELECT *, {sql.ROW_SECONDS} AS amount, datediff('month', log_date, latest) AS age
            FROM (SELECT *, {LATEST_MONTH_SQL} AS latest FROM daily_usage))
        SELECT contract, strftime(latest, '%Y-%m'), coalesce(sum(amount) FILTER (age = 1), 0),
            coalesce(sum(amount) FILTER (age = 0), 0), true
        FROM aged GROUP BY contract, latest HAVING max(age) > 0"""
    is_valid = expr("predicted_seconds >= 0 AND predicted_seconds < double('inf')")
    forecast_df = models.next_month_usage_forecast(spark, data_dir)
    assert_rows_equal(
        forecast_df.withColumn("predicted_seconds", is_valid),
        fetch_sql_rows(expected_sql, data_dir),
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_mae_is_at_most_half_of_median_baseline(spark, data_root, size):
    result = forecast.usage_forecast(dataset.daily_usage(spark, str(data_root / size)))
    forecast_pdf = result.predictions.toArrow().to_pandas()
    mae = (forecast_pdf.predicted_seconds - forecast_pdf.actual_seconds).abs().mean()
    assert (
        mae
        <= (forecast_pdf.actual_seconds - forecast_pdf.actual_seconds.median())
        .abs()
        .mean()
        / 2
    )
    assert result.quality.first().mean_absolute_error == pytest.approx(mae)


def test_recommendations_are_unwatched_categories(spark, data_dir):
    watched_sql = f"""SELECT contract,
            list(DISTINCT category) FILTER (log_date < {LATEST_MONTH_SQL}) AS earlier,
            coalesce(list(DISTINCT category) FILTER (log_date >= {LATEST_MONTH_SQL}), [])
        FROM {sql.unpivot_sql("daily_usage", "contract, log_date")} WHERE total_duration IS NOT NULL
        GROUP BY contract HAVING len(earlier) BETWEEN 1 AND 4"""
    recommendations = sorted(models.category_recommendation(spark, data_dir).collect())
    expected = sorted(fetch_sql_rows(watched_sql, data_dir))
    for row, (contract, watched_earlier, watched_later) in zip(
        recommendations, expected, strict=True
    ):
        unwatched = set(CATEGORIES).difference(watched_earlier)
        assert row.recommended in unwatched
        assert row[:3] == (
            contract,
            len(unwatched),
            len(unwatched.intersection(watched_later)),
        )
        assert row.hit == (row.recommended in watched_later)


def test_recommendations_beat_random_baseline(spark, large_data_dir):
    result = recommendation.recommend_categories(
        dataset.daily_usage(spark, large_data_dir)
    )
    eval_pdf = (
        result.predictions.toArrow()
        .to_pandas()
        .query("candidates >= 2 and adopted >= 1")
    )
    assert len(eval_pdf) >= 200
    assert eval_pdf.hit.mean() >= 1.3 * (eval_pdf.adopted / eval_pdf.candidates).mean()
    assert result.quality.first().hit_rate == pytest.approx(eval_pdf.hit.mean())


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (forecast.usage_forecast, "predicted_seconds"),
        (recommendation.recommend_categories, "recommended"),
    ],
)
def test_latest_month_does_not_leak_into_predictions(
    spark, data_dirs, model, prediction
):
    daily_df = dataset.daily_usage(spark, data_dirs["sample"])
    baseline_df, perturbed_df = (
        model(df).predictions for df in (daily_df, perturb_latest_month(daily_df))
    )
    assert to_multiset(baseline_df.select("contract", prediction)) == to_multiset(
        perturbed_df.select("contract", prediction)
    )
