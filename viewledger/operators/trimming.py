"""Iterative removal of interquartile range (IQR) outliers until none remain.

Trimming often takes dozens of iterations, but each reads only a few positions in the sorted
values: around the quartiles and at the fences. Rather than scanning the data on every
iteration, Spark summarizes it as a histogram, the iterations run on that on the driver, and
Spark splits the bins in which a value had to be estimated. Once a run needs no estimates, its
result is exact. This takes a handful of scans, and the histogram's size depends on the
number of iterations, not on the number of contracts.
"""

from bisect import bisect_right
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from viewledger.operators.distribution import FENCE_FACTOR
from viewledger.operators.ranking import magnitude_bucket, count_values
from viewledger.operators.reshape import to_long
from viewledger.sources.frames import create_small_df
from viewledger.workspace import materialize

_RESULT_SCHEMA = (
    "category string, rounds int, kept bigint, removed bigint, q1 double, q3 double, "
    "min_kept bigint, max_kept bigint"
)
_INITIAL_RESOLUTION = 16
_BINS_PER_SPLIT = 32


class _Bin(NamedTuple):
    least: int
    greatest: int
    copies: int
    bucket: int


class _Histogram:
    """Sorted, disjoint bins. ``guessed`` tracks the bins in which a lookup had to be estimated."""

    def __init__(self, bins: set[_Bin]):
        self.bins = sorted(bins)
        self.starts = [0, *accumulate(bin_.copies for bin_ in self.bins)]
        self.guessed: set[_Bin] = set()

    def value_at(self, position: int) -> int:
        """Return the value at a zero-based position, assuming a uniform distribution within a bin."""
        index = bisect_right(self.starts, position) - 1
        bin_min, bin_max, count, _ = self.bins[index]
        if bin_min == bin_max:
            return bin_min
        self.guessed.add(self.bins[index])
        return bin_min + (bin_max - bin_min) * (position - self.starts[index]) // (
            count - 1
        )

    def count_up_to(self, value: int) -> int:
        """Count the values that are at most ``value``, assuming a uniform distribution within a bin."""
        index = bisect_right(self.bins, value, key=lambda bin_: bin_.least) - 1
        if index < 0 or self.bins[index].greatest <= value:
            return self.starts[index + 1]
        self.guessed.add(self.bins[index])
        bin_min, bin_max, count, _ = self.bins[index]
        covered_fraction = Fraction(value - bin_min + 1, bin_max - bin_min)
        return self.starts[index] + ceil(covered_fraction * (count - 1))

    def quantile(self, p: Fraction, start: int, end: int) -> Fraction:
        position = start + p * (end - start - 1)
        lower = self.value_at(floor(position))
        upper = self.value_at(ceil(position))
        return lower + (position - floor(position)) * (upper - lower)


def _trim_outliers(histogram: _Histogram, fence_factor: Fraction) -> tuple:
    """Trim until no outliers remain. The kept values always form one contiguous range of positions."""
    total = histogram.starts[-1]
    start, end, iterations = 0, total, 0
    while True:
        q1, q3 = (histogram.quantile(Fraction(k, 4), start, end) for k in (1, 3))
        fence_distance = fence_factor * (q3 - q1)
        inlier_range = (
            max(start, histogram.count_up_to(ceil(q1 - fence_distance) - 1)),
            min(end, histogram.count_up_to(floor(q3 + fence_distance))),
        )
        if inlier_range == (start, end):
            min_max = histogram.value_at(start), histogram.value_at(end - 1)
            return (
                iterations,
                end - start,
                total - end + start,
                float(q1),
                float(q3),
                *min_max,
            )
        (start, end), iterations = inlier_range, iterations + 1


def _collect_bins(
    counts: DataFrame, *split_keys: Column | str
) -> list[tuple[str, _Bin]]:
    """Collect one bin per category, bucket and combination of ``split_keys`` to the driver."""
    bin_stats = counts.groupBy("category", "bucket", *split_keys).agg(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.sum("copies").alias("copies"),
    )
    return [
        (row[0], _Bin(*row[1:]))
        for row in bin_stats.select("category", *_Bin._fields).collect()
    ]


def _refine_bins(
    counts: DataFrame, coarse_bins: list[tuple[str, _Bin]]
) -> list[tuple[str, _Bin]]:
    """Collect the finer bins that replace ``coarse_bins``."""
    # Safe to broadcast: at most eight bins per category and iteration.
    bin_ranges = create_small_df(
        counts.sparkSession,
        [
            (category, bin_.bucket, bin_.least, bin_.greatest)
            for category, bin_ in coarse_bins
        ],
        "category string, bucket bigint, low bigint, high bigint",
    )
    counts_in_range = counts.join(broadcast(bin_ranges), ["category", "bucket"]).filter(
        "value >= low AND value <= high"
    )
    sub_bin_index = expr(f"(value - low) div ((high - low) div {_BINS_PER_SPLIT} + 1)")
    return _collect_bins(counts_in_range, "low", sub_bin_index)


def compute_trimmed_ranges(
    totals: DataFrame, fence_factor: float = FENCE_FACTOR
) -> DataFrame:
    """Return the range of each category's totals after iteratively removing all outliers."""
    if fence_factor < 0.5:
        raise ValueError(
            "Fences closer than half an interquartile range can remove every value."
        )
    long_totals = to_long(totals, []).filter("total_duration IS NOT NULL")
    counts = materialize(
        count_values(long_totals, ["category"], "total_duration").withColumn(
            "bucket", magnitude_bucket("value", _INITIAL_RESOLUTION)
        )
    )
    bins_by_category: dict[str, set[_Bin]] = defaultdict(set)
    results = {}
    new_bins = _collect_bins(counts)
    while new_bins:
        for category, bin_ in new_bins:
            bins_by_category[category].add(bin_)
        coarse_bins = []
        for category in {category for category, _ in new_bins}:
            histogram = _Histogram(bins_by_category[category])
            results[category] = _trim_outliers(histogram, Fraction(fence_factor))
            bins_by_category[category] -= histogram.guessed
            coarse_bins += [(category, bin_) for bin_ in histogram.guessed]
        new_bins = _refine_bins(counts, coarse_bins) if coarse_bins else []
    rows = [(category, *result) for category, result in sorted(results.items())]
    return create_small_df(totals.sparkSession, rows, _RESULT_SCHEMA)
