"""K-means audience segmentation by category mix and by RFM (recency, frequency, viewing time)."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    stddev_pop,
)

from viewledger.functions.aggregates import repeatable_mean
from viewledger.functions.categories import favourite_category
from viewledger.models.kmeans import (
    Centroids,
    Clustering,
    choose_initial_centroids,
    find_farthest_point,
    fit_kmeans,
    nearest_centroid,
)
from viewledger.models.mix import SHARE_COLUMNS, with_category_shares
from viewledger.operators.monthly import MONTH_KEY
from viewledger.operators.ranking import magnitude_bucket
from viewledger.operators.rfm import MEASURES, select_rfm_measures
from viewledger.schema import CATEGORIES
from viewledger.workspace import cached, materialize

_STANDARDIZED_COLUMNS = tuple(f"{measure}_z" for measure in MEASURES)
_RFM_MAX_ITERATIONS = 100
_RFM_CONVERGENCE_TOLERANCE = 0.005


def _look_up(mapping: dict[int, int], key_column: str, data_type: str) -> Column:
    cases = "".join(f"WHEN {key} THEN {value} " for key, value in mapping.items())
    return expr(f"CASE {key_column} {cases}END" if mapping else "NULL").cast(data_type)


def cluster_by_category_mix(totals: DataFrame, max_iterations: int = 20) -> DataFrame:
    """Cluster contracts with a similar category mix using k-means.

    Each contract is initially assigned to the cluster named after its most-watched category.
    """
    category_names = lit(list(CATEGORIES))
    initial_cluster = (array_position(category_names, favourite_category()) - 1).cast(
        "int"
    )
    shares = with_category_shares(totals).select(
        "contract", *SHARE_COLUMNS, initial_cluster.alias("start")
    )
    with cached(materialize(shares)) as points:
        clustering = fit_kmeans(points, SHARE_COLUMNS, col("start"), max_iterations)
    return points.withColumn("number", clustering.assignment).select(
        "contract",
        get(category_names, "number").alias("cluster"),
        _look_up(clustering.sizes, "number", "bigint").alias("cluster_size"),
        expr("number != start AS moved"),
    )


def _standardize(measures: DataFrame) -> DataFrame:
    """Add a z-score column for each measure; a constant measure becomes 0."""
    moments = measures.agg(
        *[array(avg(name), stddev_pop(name)) for name in MEASURES]
    ).first()
    # Round off floating-point noise, which depends on the order in which tasks finish.
    return measures.withColumns(
        {
            scaled_name: expr(
                f"({name} - {mean:.8e}) / {stddev:.8e}" if stddev else "0D"
            )
            for name, scaled_name, (mean, stddev) in zip(
                MEASURES, _STANDARDIZED_COLUMNS, moments
            )
        }
    )


def _init_centroids(points: DataFrame, n_clusters: int) -> Centroids:
    """Choose initial centroids from a weighted grid summary of the points.

    The grid has at most 31 recency values times 31 frequency values times a few hundred
    logarithmic viewing time buckets, regardless of the number of contracts.
    """
    grid = points.groupBy(
        "recency", "frequency", magnitude_bucket("monetary_z", 16).alias("step")
    )
    cells = grid.agg(*map(repeatable_mean, _STANDARDIZED_COLUMNS), count("*"))
    summary = np.array(sorted(cells.drop("recency", "frequency", "step").collect()))
    return (
        choose_initial_centroids(summary[:, :-1], summary[:, -1], n_clusters)
        if len(summary)
        else {}
    )


def _learn(points: DataFrame, n_clusters: int) -> Clustering:
    def fit_from_centroids(centroids: Centroids) -> Clustering:
        assignment = nearest_centroid(_STANDARDIZED_COLUMNS, centroids)
        return fit_kmeans(
            points,
            _STANDARDIZED_COLUMNS,
            assignment,
            _RFM_MAX_ITERATIONS,
            _RFM_CONVERGENCE_TOLERANCE,
        )

    centroids = _init_centroids(points, n_clusters)
    if not centroids:
        return Clustering(lit(0), {}, {})
    clustering = fit_from_centroids(centroids)
    # Points that share a grid cell, or a cluster that became empty, can leave too few clusters.
    for _ in range(n_clusters):
        if len(clustering.means) < n_clusters:
            new_centroid = find_farthest_point(
                points, _STANDARDIZED_COLUMNS, clustering.means
            )
            clustering = fit_from_centroids(
                {**clustering.means, max(clustering.means) + 1: new_centroid}
            )
    return clustering


def cluster_by_rfm(months: DataFrame, n_clusters: int = 3) -> DataFrame:
    """Cluster on standardized RFM measures, numbering clusters by ascending viewing time."""
    with cached(materialize(select_rfm_measures(months))) as measures:
        points = _standardize(measures)
        clustering = _learn(points, n_clusters)
    by_monetary = sorted(
        clustering.means, key=lambda cluster_id: clustering.means[cluster_id][::-1]
    )
    ranks = {cluster_id: rank for rank, cluster_id in enumerate(by_monetary, 1)}
    return points.withColumn("number", clustering.assignment).select(
        *MONTH_KEY, *MEASURES, _look_up(ranks, "number", "int").alias("cluster")
    )
