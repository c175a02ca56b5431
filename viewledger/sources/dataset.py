"""Readers for the input tables, stored as ``<name>.parquet`` in one folder.

Explicit schemas avoid the Spark job that schema inference would trigger.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from viewledger import schema
from viewledger.sources.filesystem import escape_glob
from viewledger.sources.frames import create_small_df
from viewledger.sources.tables import ParquetTable


def _read_parquet(
    spark: SparkSession, data_dir: str, table_name: str, schema_ddl: str
) -> DataFrame:
    return spark.read.schema(schema_ddl).parquet(
        escape_glob(f"{data_dir}/{table_name}.parquet")
    )


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the daily JSON files."""
    return _read_parquet(spark, data_dir, "log_lines", schema.LOG_LINES)


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file listing of the log folder."""
    return _read_parquet(spark, data_dir, "log_files", schema.LOG_FILES)


def viewing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed but uncleaned log records."""
    return _read_parquet(spark, data_dir, "viewing_log", schema.VIEWING_LOG)


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily usage table. It is append-only, so it may contain duplicate keys."""
    return _read_parquet(spark, data_dir, "daily_usage", schema.DAILY_USAGE)


def daily_usage_table(data_dir: str) -> ParquetTable:
    """Return the daily usage table as a ``ParquetTable``, for jobs that take a source table."""
    return ParquetTable(f"{data_dir}/daily_usage.parquet", schema.DAILY_USAGE)


def app_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the app-to-category lookup table."""
    return _read_parquet(spark, data_dir, "app_categories", schema.APP_CATEGORIES)


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the churn labels, which flag the contracts that billing reports as cancelled."""
    return _read_parquet(spark, data_dir, "churn_labels", schema.CHURN_LABELS)


def campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each marketing campaign's audience, covering both treatment and control groups."""
    return _read_parquet(spark, data_dir, "campaigns", schema.CAMPAIGNS)


def default_app_categories(spark: SparkSession) -> DataFrame:
    """Return the default app-to-category lookup table, for callers without their own."""
    return create_small_df(
        spark, schema.DEFAULT_APP_CATEGORIES.items(), schema.APP_CATEGORIES
    )


def read_validated_app_categories(spark: SparkSession, path: str) -> DataFrame:
    """Read a custom lookup table and validate that each app has exactly one known category.

    Duplicate apps would double-count viewing time, and unknown categories would silently drop it.
    """
    app_categories_df = spark.read.parquet(path)
    has_known_category = count_if(col("category").isin(*schema.CATEGORIES)) == 1
    validation_df = app_categories_df.groupBy("app_name").agg(
        ((count("*") == 1) & has_known_category).alias("is_valid")
    )
    if invalid_row := validation_df.filter("NOT is_valid").first():
        raise ValueError(
            f"{invalid_row.app_name!r} needs exactly one of {schema.CATEGORIES} in {path}."
        )
    return app_categories_df
