"""Recommend an unwatched category for each contract.

Each contract is offered the most popular unwatched category among its peers: contracts with the
same favourite that watch every category it watches. Scores use hierarchical Bayesian smoothing:
the peer rate shrinks toward the rate for that favourite, which shrinks toward the global rate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, explode, expr, get, last_day, lit

from viewledger.functions.aggregates import exact_sum
from viewledger.functions.categories import favourite_category, taste_bitmask
from viewledger.models.outcome import ModelResult
from viewledger.operators.calendar import latest_date
from viewledger.schema import CATEGORIES, DURATION_COLUMNS
from viewledger.workspace import materialize

# Smoothing strength: the prior carries the weight of this many peers.
_PRIOR_WEIGHT = 20
_ALL_CATEGORIES_MASK = 2 ** len(CATEGORIES) - 1


def _compute_best_offers(contracts: DataFrame) -> DataFrame:
    """Return the top-scoring offer per (favourite, taste) pair, based on counts of those pairs."""

    def smoothed_rate(peer_condition: str, prior: Column) -> Column:
        viewer_count = expr(
            f"sum(if({peer_condition} AND getbit(peer_taste, offer) = 1, peers, 0))"
        )
        peer_count = expr(f"sum(if({peer_condition}, peers, 0))")
        return (viewer_count + _PRIOR_WEIGHT * prior) / (peer_count + _PRIOR_WEIGHT)

    global_rate = smoothed_rate("true", prior=lit(0.5))
    favourite_rate = smoothed_rate("peer_favourite = favourite", prior=global_rate)
    score = smoothed_rate(
        "peer_favourite = favourite AND peer_taste & taste = taste",
        prior=favourite_rate,
    )
    return (
        contracts.groupBy(
            expr("favourite AS peer_favourite"), expr("taste AS peer_taste")
        )
        .agg(count("*").alias("peers"))
        .withColumn("favourite", explode(lit(list(CATEGORIES))))
        .selectExpr("*", f"explode(sequence(1, {_ALL_CATEGORIES_MASK - 1})) AS taste")
        .selectExpr("*", f"explode(sequence(0, {len(CATEGORIES) - 1})) AS offer")
        .filter("getbit(taste, offer) = 0")
        .groupBy("favourite", "taste", "offer")
        .agg(score.alias("score"))
        .groupBy("favourite", "taste")
        .agg(expr("min(struct(-score, offer)).offer AS offer"))
    )


def recommend_categories(daily: DataFrame) -> ModelResult:
    """Recommend categories from earlier months and evaluate on the held-out latest month."""
    in_history = last_day("log_date") < latest_date(daily)
    contracts = materialize(
        daily.withColumns({"in_history": in_history, "watched": taste_bitmask()})
        .groupBy("contract")
        .agg(
            *[
                exact_sum(f"if(in_history, {name}, NULL)").alias(name)
                for name in DURATION_COLUMNS
            ],
            expr("bit_or(if(in_history, 0, watched)) AS later_taste"),
        )
        .withColumns({"favourite": favourite_category(), "taste": taste_bitmask()})
        .drop(*DURATION_COLUMNS)
        .filter("taste > 0")
    )
    # Safe to broadcast: 5 favourites x 30 taste bitmasks with an unwatched category.
    predictions = contracts.join(
        broadcast(_compute_best_offers(contracts)), ["favourite", "taste"]
    ).select(
        "contract",
        expr(f"{len(CATEGORIES)} - bit_count(taste) AS candidates"),
        expr("bit_count(later_taste & ~taste) AS adopted"),
        get(lit(list(CATEGORIES)), "offer").alias("recommended"),
        expr("getbit(later_taste, offer) = 1 AS hit"),
    )
    metrics = predictions.filter("candidates >= 2 AND adopted >= 1").selectExpr(
        "count(*) AS contracts",
        "avg(int(hit)) AS hit_rate",
        "avg(adopted / candidates) AS hit_rate_by_chance",
    )
    return ModelResult(predictions, metrics)
