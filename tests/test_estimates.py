"""Tests that compare approximate aggregates and samples with exact results from DuckDB."""

from collections import Counter, defaultdict
from math import ceil, floor

import pytest

from tests.builders import session_setting
from tests.comparison import to_multiset, fetch_sql_rows
from viewledger.operators.segments import draw_stratified_sample
from viewledger.operators.sketches import find_heavy_hitters
from viewledger.queries import estimates, inputs, segments
from viewledger.queries import shared_sql as sql


def assert_rank_error_within_one_percent(estimated_rows, value_rows, probabilities):
    groups = defaultdict(list)
    for first_key, second_key, value in sorted(value_rows):
        groups[first_key, second_key].append(value)
    assert Counter(row[:2] for row in estimated_rows) == Counter(list(groups))
    for first_key, second_key, n, *quantiles in estimated_rows:
        sorted_values = groups[first_key, second_key]
        assert n == len(sorted_values)
        assert quantiles == sorted(quantiles)
        for p, value in zip(probabilities, quantiles, strict=True):
            assert (
                value
                in sorted_values[
                    max(floor((p - 0.01) * n), 1) - 1 : ceil((p + 0.01) * n)
                ]
            )


def test_approx_record_duration_quantiles(spark, data_dir):
    values_sql = f"WITH {sql.DAILY_FROM_LOG_CTES} SELECT log_date, app_name, total_duration FROM usable"
    estimated_rows = estimates.approx_record_duration_quantiles(
        spark, data_dir
    ).collect()
    probabilities = [0.25, 0.5, 0.75, 0.95]
    assert_rank_error_within_one_percent(
        estimated_rows, fetch_sql_rows(values_sql, data_dir), probabilities
    )


def test_approx_category_reach(spark, data_dir):
    exact_sql = f"""WITH {sql.DAILY_FROM_LOG_CTES},
        periods AS (SELECT *, unnest([log_date::TEXT, {sql.MONTH}, 'ALL']) AS period FROM usable),
        cells AS (SELECT period, unnest([category, 'ALL']) AS category, contract FROM periods)
        SELECT period, category, count(*), count(DISTINCT contract) FROM cells GROUP BY ALL"""
    expected = [
        (period, category, n_records, pytest.approx(n_contracts, rel=0.05, abs=2))
        for period, category, n_records, n_contracts in sorted(
            fetch_sql_rows(exact_sql, data_dir)
        )
    ]
    assert (
        sorted(estimates.approx_category_reach(spark, data_dir).collect()) == expected
    )


def assert_heavy_hitters(heavy_hitters, exact_counts: dict[str, int]):
    total = sum(exact_counts.values())
    contracts = [row.contract for row in heavy_hitters]
    assert len(contracts) == len(set(contracts))
    assert set(contracts) >= {
        contract for contract, count in exact_counts.items() if count >= 0.001 * total
    }
    for contract, estimate, reported_total in heavy_hitters:
        assert exact_counts[contract] >= 0.0005 * total
        assert abs(estimate - exact_counts[contract]) <= 0.0005 * total
        assert reported_total == total


def test_approx_heavy_contracts(spark, data_dir):
    exact_sql = "SELECT contract, count(*) FROM viewing_log WHERE contract IS NOT NULL GROUP BY ALL"
    heavy_hitters = estimates.approx_heavy_contracts(spark, data_dir).collect()
    assert_heavy_hitters(heavy_hitters, dict(fetch_sql_rows(exact_sql, data_dir)))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    contract_expr = """CASE WHEN id % 1000 = 1 THEN 'just heavy' WHEN id % 2100 = 2 THEN 'too light'
        WHEN id % 3 = 0 THEN '' ELSE string(id) END AS contract"""
    log_df = spark.range(0, 400_000, 1, 3).selectExpr(contract_expr)
    # With AQE disabled, some of the tasks that merge sketches receive an empty partition.
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        heavy_hitters = find_heavy_hitters(log_df).collect()
    assert_heavy_hitters(
        heavy_hitters, Counter(log_df.toArrow()["contract"].to_pylist())
    )


def test_stratified_sample_draws_ten_percent_of_each_segment(spark, data_dir):
    segments_sql = (
        f"WITH {sql.SEGMENT_CTES} SELECT month, contract, segment FROM segments"
    )
    population = fetch_sql_rows(segments_sql, data_dir)
    stratum_sizes = Counter((month, segment) for month, _, segment in population)
    sample_rows = segments.segment_stratified_sample(spark, data_dir).collect()
    assert Counter(row[:3] for row in sample_rows) <= Counter(population)
    assert Counter(
        (row.month, row.segment, row.segment_size) for row in sample_rows
    ) == {(*stratum, size): ceil(size / 10) for stratum, size in stratum_sizes.items()}


def test_stratified_sample_depends_on_seed_but_not_row_order(spark, data_dirs):
    segments_df = inputs.segments(spark, data_dirs["sample"])
    sample_rows = to_multiset(draw_stratified_sample(segments_df))
    assert sample_rows == to_multiset(
        draw_stratified_sample(segments_df.repartition(5))
    )
    assert sample_rows != to_multiset(draw_stratified_sample(segments_df, seed=1))


def test_stratified_sample_preserves_segment_distribution(spark, large_data_dir):
    segment_df = inputs.segments(spark, large_data_dir).filter("segment = 'High'")
    sample_df = segment_df.join(
        draw_stratified_sample(segment_df), ["month", "contract"], "left_semi"
    )
    cdf_exprs = [f"avg(int(frequency <= {days}))" for days in range(1, 32)]
    assert sample_df.selectExpr(*cdf_exprs).first() == pytest.approx(
        tuple(segment_df.selectExpr(*cdf_exprs).first()), abs=0.05
    )
