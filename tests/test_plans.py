"""Check the physical plan properties that determine query performance on a large cluster."""

import pytest
from tests.plan_shapes import get_plan_operators, get_formatted_plan
from viewledger.operators.calendar import filter_by_months
from viewledger.queries.catalog import get_all_queries
from viewledger.sources import dataset

SLOW_OPERATORS = {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}


@pytest.fixture
def run(spark, data_dirs):
    return lambda name: get_all_queries()[name](spark, data_dirs["sample"])


def test_top_n_candidates_are_filtered_before_window_shuffle(run):
    operators = get_plan_operators(run("top_contracts_per_category"))
    downstream_operators = operators[operators.index("BroadcastHashJoin") :]
    assert (
        downstream_operators.count("Exchange")
        == downstream_operators.count("Window")
        == 1
    )
    assert SLOW_OPERATORS.isdisjoint(operators)


def test_month_filter_prunes_partitions(spark, data_dirs, warehouse):
    warehouse.daily.append(
        dataset.daily_usage(spark, data_dirs["odd"]).filter("day(log_date) = 9")
    )
    plan = get_formatted_plan(
        filter_by_months(warehouse.daily.read(spark), ["2024-02"])
    )
    (partition_filters,) = [
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    ]
    assert "2024-02-01" in partition_filters and "2024-02-29" in partition_filters
