"""Input loaders and staging directories shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators import cleaning, monthly, rfm
from viewledger.sources import dataset, log_folder
from viewledger.sources.warehouse import Warehouse
from viewledger.workspace import generate_staging_path


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared staging directory."""
    return Warehouse(generate_staging_path(spark, "warehouse"))


def restore_log_folder(spark: SparkSession, data_dir: str) -> str:
    """Rebuild the original log folder from the archived lines and return its staging path."""
    log_dir = generate_staging_path(spark, "logs")
    log_folder.restore_lines(dataset.log_lines(spark, data_dir), log_dir)
    return log_dir


def load_log_and_apps(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return dataset.viewing_log(spark, data_dir), dataset.app_categories(spark, data_dir)


def load_usable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_usable_records(*load_log_and_apps(spark, data_dir))


def load_lifetime_totals(
    spark: SparkSession, data_dir: str, wide: bool = False
) -> DataFrame:
    return monthly.lifetime_totals(dataset.daily_usage(spark, data_dir), wide)


def load_monthly_totals(
    spark: SparkSession, data_dir: str, wide: bool = False
) -> DataFrame:
    return monthly.compute_monthly_totals(dataset.daily_usage(spark, data_dir), wide)


def load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.build_monthly_baskets(dataset.daily_usage(spark, data_dir))


def statistics(spark: SparkSession, data_dir: str, wide: bool = False) -> DataFrame:
    return monthly.compute_monthly_statistics(
        load_monthly_totals(spark, data_dir, wide)
    )


def load_contract_months(
    spark: SparkSession, data_dir: str, wide: bool = False
) -> DataFrame:
    return monthly.contract_months(dataset.daily_usage(spark, data_dir), wide)


def segments(spark: SparkSession, data_dir: str, wide: bool = False) -> DataFrame:
    return rfm.with_segment(load_contract_months(spark, data_dir, wide))
