"""Match Low and Mid contracts to High contracts with nearly the same category mix.

An all-pairs comparison is too expensive, so High contracts are downsampled to one candidate
per cell of a grid that is fine enough for the tolerance. The candidate count is then bounded
by the grid (about 620,000 per month at 0.05) rather than by the data. The Low and Mid contracts
(the queries) are hashed into shards of bounded size, and each shard is searched against its
month's candidates.
"""

from math import floor

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, struct

from viewledger.models import nearest
from viewledger.models.mix import SHARE_COLUMNS, with_category_shares
from viewledger.operators.monthly import MONTH_KEY
from viewledger.workspace import materialize

cloudpickle.register_pickle_by_value(nearest)

_MATCHES_SCHEMA = (
    "month string, contract string, segment string, lookalike string, distance double"
)

# Shard even small months, so that parallelism stays high when there are only a few.
_MIN_SHARDS = 8


def _select_candidates(shares: DataFrame, tolerance: float) -> DataFrame:
    # Shares sum to 1, so two share vectors in one cell are less than two cell widths apart.
    n_bins = floor(2 / tolerance) + 1
    return (
        shares.where("segment = 'High'")
        .groupBy(
            "month", *[expr(f"int({share} * {n_bins})") for share in SHARE_COLUMNS]
        )
        .agg(F.min(struct("contract", *SHARE_COLUMNS)).alias("example"))
        .select("month", "example.*")
    )


def find_lookalikes(
    segments: DataFrame, tolerance: float = 0.05, seekers_per_task: int = 500_000
) -> DataFrame:
    """Match each Low or Mid contract to a High one at most ``tolerance`` farther than the nearest."""
    shares = materialize(
        with_category_shares(segments).select(*MONTH_KEY, "segment", *SHARE_COLUMNS)
    )
    queries = shares.where("segment != 'High'")
    shard_count = expr(f"greatest(ceil(count(*) / {seekers_per_task}), {_MIN_SHARDS})")
    # Safe to broadcast: there is only one row per calendar month.
    shard_counts = broadcast(queries.groupBy("month").agg(shard_count.alias("shards")))
    sharded_queries = queries.join(shard_counts, "month").selectExpr(
        *MONTH_KEY,
        "segment",
        *SHARE_COLUMNS,
        "pmod(xxhash64(contract), shards) AS shard",
    )
    replicated_candidates = (
        _select_candidates(shares, tolerance)
        .join(shard_counts, "month")
        .selectExpr(
            *MONTH_KEY, *SHARE_COLUMNS, "explode(sequence(0L, shards - 1)) AS shard"
        )
        .withColumnRenamed("month", "example_month")
    )
    shards = sharded_queries.groupBy("month", "shard").cogroup(
        replicated_candidates.groupBy("example_month", "shard")
    )
    return shards.applyInPandas(nearest.match_shard, _MATCHES_SCHEMA)
