"""Check exact quantiles and outlier trimming against NumPy on edge-case distributions."""

import numpy as np
import pytest

from tests.builders import duration_values
from tests.comparison import assert_rows_equal
from viewledger import schema
from viewledger.operators.ranking import (
    discrete_quartiles,
    interpolated_quartiles,
    count_values,
)
from viewledger.operators.trimming import compute_trimmed_ranges
from viewledger.sources.frames import create_small_df

QUARTILES = [0.25, 0.5, 0.75]
_rng = np.random.default_rng(0)
SAMPLES = {
    "one value": [7],
    "two values": [-3, 10],
    "mostly zero": [0] * 700 + list(range(300)),
    "both signs": _rng.integers(-(10**6), 10**6, 1001).tolist(),
    "close and large": (10**12 + _rng.standard_t(2, 3000) * 1000).astype(int).tolist(),
    "long tail": _rng.lognormal(8, 2.5, 5000).astype(int).tolist(),
    "powers": [2**power for power in range(50)],
}


@pytest.mark.parametrize(
    ("quartiles", "method"),
    [(discrete_quartiles, "inverted_cdf"), (interpolated_quartiles, "linear")],
)
def test_quartiles_match_numpy(spark, quartiles, method):
    rows = [(name, value) for name, values in SAMPLES.items() for value in values]
    counts_df = count_values(
        create_small_df(spark, rows, "name string, x bigint"), ["name"], "x"
    )
    expected = [
        (name, len(values), *np.quantile(values, QUARTILES, method=method).tolist())
        for name, values in SAMPLES.items()
    ]
    assert_rows_equal(quartiles(counts_df, ["name"]), expected)


def reference_trim_outliers(values: list[int]) -> tuple:
    remaining, iterations = np.array(values), 0
    while True:
        q1, _, q3 = np.quantile(remaining, QUARTILES)
        inliers = remaining[
            (remaining >= q1 - 1.5 * (q3 - q1)) & (remaining <= q3 + 1.5 * (q3 - q1))
        ]
        if len(inliers) == len(remaining):
            return (
                iterations,
                len(remaining),
                len(values) - len(remaining),
                q1,
                q3,
                remaining.min(),
                remaining.max(),
            )
        remaining, iterations = inliers, iterations + 1


@pytest.mark.parametrize("name", SAMPLES)
def test_outlier_trimming_matches_numpy(spark, name):
    rows = [("2022-04", "A", *duration_values(tv=value)) for value in SAMPLES[name]]
    ranges_df = compute_trimmed_ranges(
        create_small_df(spark, rows, schema.MONTHLY_TOTALS)
    )
    assert_rows_equal(ranges_df, [("TV", *reference_trim_outliers(SAMPLES[name]))])
