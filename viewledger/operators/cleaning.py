"""Filter out incomplete log records and enrich the rest with a date and a category.

All transformations are row-level and support both batch and streaming input.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit

from viewledger.functions.dates import parse_file_date
from viewledger.functions.evaluation import evaluate_once
from viewledger.functions.missing import is_incomplete, is_missing_text
from viewledger.schema import UNKNOWN_CATEGORY


def filter_incomplete_records(
    log: DataFrame, match_whole_marker: bool = False
) -> DataFrame:
    """Return records with a missing value, adding one flag per checked column."""
    missing_flags = {
        "missing_contract": is_missing_text("contract", match_whole_marker),
        "missing_app": is_missing_text("app_name", match_whole_marker),
        "missing_duration": isnull("total_duration"),
    }
    return log.withColumns(missing_flags).filter(" OR ".join(missing_flags))


def filter_complete_records(
    log: DataFrame, match_whole_marker: bool = False
) -> DataFrame:
    """Return records that have a contract, an app and a duration. Duplicates are preserved."""
    return log.filter(~is_incomplete(match_whole_marker))


def with_log_date(log: DataFrame) -> DataFrame:
    """Derive ``log_date`` from ``file_name`` unless the column already exists."""
    if "log_date" in log.columns:
        return log
    return log.withColumn("log_date", evaluate_once(parse_file_date()))


def with_category(log: DataFrame, apps: DataFrame, how: str = "left") -> DataFrame:
    """Look up each record's ``category``. Unknown apps get null, or are dropped by an inner join.

    The broadcast hint is deliberately omitted: Spark broadcasts ``apps`` if it fits within
    ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles and splits the skewed
    partitions of popular apps.
    """
    return log.join(apps.select("app_name", "category"), "app_name", how)


def categorize_records(
    log: DataFrame, apps: DataFrame, match_whole_marker: bool = False
) -> DataFrame:
    """Return complete records with date and category, keeping undated files and unknown apps."""
    return with_category(
        filter_complete_records(log, match_whole_marker), apps
    ).withColumns(
        {
            "log_date": parse_file_date(),
            "category": coalesce("category", lit(UNKNOWN_CATEGORY)),
        }
    )


def filter_usable_records(
    log: DataFrame, apps: DataFrame, match_whole_marker: bool = False
) -> DataFrame:
    """Return the source records for the daily table, with ``log_date`` and ``category``.

    A usable record comes from a daily log file and has a contract, a known app and a duration.
    """
    complete_records = log.filter(
        isnotnull("total_duration") & ~is_missing_text("contract", match_whole_marker)
    )
    return with_log_date(with_category(complete_records, apps, "inner")).filter(
        "log_date IS NOT NULL"
    )
