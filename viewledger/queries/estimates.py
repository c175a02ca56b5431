"""Approximate queries over the viewing log using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators import sketches
from viewledger.queries import inputs
from viewledger.sources import dataset


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and overall distinct contracts per category from daily sketches."""
    sketch_table = inputs.create_warehouse(spark).reach_sketches
    sketch_table.replace(
        sketches.reach_sketches(inputs.load_usable_records(spark, data_dir))
    )
    return sketches.estimate_reach(sketch_table.read(spark))


def approx_heavy_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter contract values in the log, such as shared accounts and placeholders."""
    return sketches.find_heavy_hitters(dataset.viewing_log(spark, data_dir))


def approx_record_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate record duration quantiles per day and app to detect faulty reporting early."""
    return sketches.estimate_duration_quantiles(
        inputs.load_usable_records(spark, data_dir)
    )
