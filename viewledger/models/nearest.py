"""Executor-side nearest-neighbour search for lookalike matching.

This module is pickled by value for the executors, so it imports nothing from the package.
"""

import numpy as np
import pandas as pd

_DISTANCES_AT_ONCE = 20_000


def _squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, [axis]] - targets[:, axis]) ** 2 for axis in range(points.shape[1])
    )


def find_nearest_targets(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest target.

    Points are split recursively along their widest axis, as in a k-d tree. Each node prunes
    targets that are farther than its most central target everywhere in its bounding box, so few
    distances are computed (the filtering algorithm of Kanungo et al., 2002).
    """
    nearest = np.empty(len(points), dtype=np.int64)
    stack = [(np.arange(len(points)), np.arange(len(targets)))]
    while stack:
        point_ids, candidate_ids = stack.pop()
        node_points = points[point_ids]
        candidates = targets[candidate_ids]
        if (
            len(point_ids) == 1
            or len(point_ids) * len(candidate_ids) <= _DISTANCES_AT_ONCE
        ):
            nearest[point_ids] = candidate_ids[
                _squared_distances(node_points, candidates).argmin(axis=1)
            ]
            continue
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        central = candidates[
            _squared_distances((low + high)[None] / 2, candidates).argmin()
        ]
        corners = np.where(candidates > central, high, low)
        keep_mask = ((corners - candidates) ** 2).sum(axis=1) <= (
            (corners - central) ** 2
        ).sum(axis=1)
        sorted_ids = point_ids[np.argsort(node_points[:, (high - low).argmax()])]
        stack += [
            (half, candidate_ids[keep_mask]) for half in np.array_split(sorted_ids, 2)
        ]
    return nearest


def match_shard(seekers: pd.DataFrame, examples: pd.DataFrame) -> pd.DataFrame:
    """Return each ``seekers`` row's nearest ``examples`` row by category mix, with the distance."""
    if seekers.empty or examples.empty:
        return pd.DataFrame()
    share_columns = [name for name in seekers.columns if name.endswith("_share")]
    examples = examples.sort_values("contract")
    points = seekers[share_columns].to_numpy()
    targets = examples[share_columns].to_numpy()
    nearest_ids = find_nearest_targets(points, targets)
    return seekers[["month", "contract", "segment"]].assign(
        lookalike=examples["contract"].to_numpy()[nearest_ids],
        distance=np.linalg.norm(points - targets[nearest_ids], axis=1),
    )
