"""Check that no single task receives all rows of a hot key that makes up a third of the table."""

from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from tests.builders import session_setting
from tests.plan_shapes import get_plan_operators, get_formatted_plan
from viewledger.operators import activity, monthly
from viewledger.schema import DURATION_COLUMNS

NUM_ROWS = 60_000

# Scale down the AQE thresholds for splitting skewed partitions to match the test data size.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def daily(spark):
    """Yield skewed daily usage where every third row belongs to one contract on the latest day."""
    with ExitStack() as stack:
        for name, value in SMALL_CLUSTER_CONF.items():
            stack.enter_context(session_setting(spark, name, value))
        yield spark.range(0, NUM_ROWS, 1, 8).selectExpr(
            "if(id % 3 = 0, 'hot', string(id div 9)) AS contract",
            "date_sub(DATE '2022-04-30', if(id % 3 = 0, 0, int(id % 9))) AS log_date",
            *[
                f"pmod(xxhash64(id, '{name}'), 86400) AS {name}"
                for name in DURATION_COLUMNS
            ],
            "TIMESTAMP_NTZ '2022-05-01' AS loaded_at",
        )


@pytest.mark.parametrize(
    "operator",
    [
        monthly.contract_months,
        monthly.lifetime_totals,
        activity.numbered_days,
    ],
)
def test_partial_aggregation_precedes_first_shuffle(daily, operator):
    operators = get_plan_operators(operator(daily))
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_get_latest_rows_uses_skew_join(daily):
    latest_df = activity.get_latest_rows(daily)
    assert sum(row.contract == "hot" for row in latest_df.collect()) == NUM_ROWS // 3
    assert "SortMergeJoin(skew=true)" in get_formatted_plan(latest_df)


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, daily, warehouse):
    warehouse.daily.append(daily)
    file_counts_df = (
        spark.read.parquet(warehouse.daily.path).groupBy("_metadata.file_path").count()
    )
    total_rows, max_file_rows = file_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == NUM_ROWS
    assert max_file_rows < NUM_ROWS / 10
