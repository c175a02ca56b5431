"""Data quality audits of the logs: what the load drops, why, and from which contracts and devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from viewledger.functions.aggregates import safe_sum, exact_sum
from viewledger.functions.dates import daily_file_name, parse_file_date
from viewledger.functions.missing import is_incomplete, is_missing_text
from viewledger.functions.text import normalise_ascii
from viewledger.operators.calendar import build_date_spine
from viewledger.operators.cleaning import filter_complete_records, with_category
from viewledger.operators.daily import DAY_KEY, PLAUSIBLE_SECONDS_RANGE, is_plausible
from viewledger.operators.json_lines import parse_lines
from viewledger.schema import DURATION_COLUMN_BY_CATEGORY, DURATION_COLUMNS
from viewledger.workspace import materialize


def validate_lines(lines: DataFrame, apps: DataFrame) -> DataFrame:
    """Parse raw lines and add each line's first rejection ``reason``, or null if it is valid."""
    reason = (
        when(isnull("log_date"), "bad_file_name")
        .when(isnotnull("defect"), col("defect"))
        .when(is_missing_text("contract"), "missing_contract")
        .when(is_missing_text("app_name"), "missing_app")
        .when(isnull("total_duration"), "bad_duration")
        .when(isnull("category"), "unknown_app")
    )
    return (
        with_category(parse_lines(lines), apps)
        .withColumn("reason", reason)
        .drop("defect")
    )


def audit_folder(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Mark each file ``ok``, ``empty`` or ``stray``, and add a row for each ``missing`` day."""
    line_counts = lines.groupBy("file_name").agg(count("*").alias("line_count"))
    found_files = materialize(
        listing.join(line_counts, "file_name", "full").withColumns(
            {"log_date": parse_file_date(), "found": lit(True)}
        )
    )
    expected_files = build_date_spine(found_files).withColumn(
        "file_name", daily_file_name(col("log_date"))
    )
    return found_files.join(
        expected_files, ["file_name", "log_date"], "full"
    ).selectExpr(
        "file_name",
        "log_date",
        """CASE WHEN found IS NULL THEN 'missing'
                WHEN log_date IS NULL THEN 'stray'
                WHEN line_count IS NULL THEN 'empty'
                ELSE 'ok' END AS status""",
        "coalesce(line_count, 0) AS line_count",
        "datediff(to_date(landed_at), log_date) AS delay_days",
    )


def unmapped_apps(log: DataFrame, apps: DataFrame) -> DataFrame:
    """Summarize the dropped viewing per unmapped app, and suggest a category for misspelled names."""
    category_lookup = apps.selectExpr(
        "app_name AS tidied", "category AS likely_category"
    )
    return (
        filter_complete_records(log)
        .join(apps, "app_name", "left_anti")
        .groupBy("app_name")
        .agg(
            count("*").alias("records"),
            count_distinct("contract").alias("contracts"),
            safe_sum("total_duration").alias("total_seconds"),
        )
        .withColumn("tidied", normalise_ascii("app_name"))
        .join(category_lookup, "tidied", "left")
        .drop("tidied")
    )


def find_outlier_sums(
    records: DataFrame, bounds: tuple[int, int] = PLAUSIBLE_SECONDS_RANGE
) -> DataFrame:
    """Return the daily sums that the load drops as out of range.

    Many devices suggest a shared contract; one very large record suggests a faulty device.
    A sum that overflows 64 bits is listed with a null ``total_duration``.
    """
    return (
        records.groupBy(*DAY_KEY, "category")
        .agg(
            exact_sum("total_duration").alias("seconds"),
            count("*").alias("records"),
            count_distinct("device").alias("devices"),
            F.max("total_duration").alias("longest_record"),
        )
        .filter(~is_plausible("seconds", bounds))
        .selectExpr(
            *DAY_KEY,
            "category",
            "try_cast(seconds AS bigint) AS total_duration",
            "records",
            "devices",
            "longest_record",
            f"if(seconds < {bounds[0]}, 'negative', 'over_day') AS reason",
        )
    )


def compute_load_funnel(
    log: DataFrame, apps: DataFrame, bounds: tuple[int, int] = PLAUSIBLE_SECONDS_RANGE
) -> DataFrame:
    """Count per file how many records each cleaning step drops and how many are kept."""
    drop_reason = (
        when(isnull(parse_file_date()), "bad_file")
        .when(is_incomplete(), "missing")
        .when(isnull("category"), "unmapped")
    )
    # Null the contract of records that fail row-level checks, so that partial aggregation
    # collapses them before the shuffle.
    daily_sums = (
        with_category(log, apps)
        .withColumn("dropped_as", drop_reason)
        .groupBy(
            "file_name",
            "dropped_as",
            "category",
            expr("if(dropped_as IS NULL, contract, NULL) AS contract"),
        )
        .agg(count("*").alias("records"), safe_sum("total_duration").alias("seconds"))
    )
    range_check_outcome = when(is_plausible("seconds", bounds), "kept").otherwise(
        "outlier"
    )
    outcome_counts = [
        expr(f"sum(if(outcome = '{outcome}', records, 0)) AS {outcome}_rows")
        for outcome in ("bad_file", "missing", "unmapped", "outlier", "kept")
    ]
    return (
        daily_sums.withColumn("outcome", coalesce("dropped_as", range_check_outcome))
        .groupBy("file_name")
        .agg(
            F.sum("records").alias("records"),
            *outcome_counts,
            expr("sum(if(outcome = 'kept', seconds, 0)) AS kept_seconds"),
        )
    )


def shared_contracts(
    records: DataFrame,
    max_devices: int = 3,
    bounds: tuple[int, int] = PLAUSIBLE_SECONDS_RANGE,
) -> DataFrame:
    """Find contracts with out-of-range daily sums on days with more than ``max_devices`` devices.

    ``dropped_sums`` and ``dropped_seconds`` are what the load drops on those shared days.
    ``dropped_seconds`` is null if it overflows 64 bits.
    """
    is_shared = col("devices") > max_devices
    category_sums = [
        exact_sum(f"if(category = '{category}', total_duration, NULL)").alias(column)
        for category, column in DURATION_COLUMN_BY_CATEGORY.items()
    ]
    dropped_sums = [
        when(is_shared & ~is_plausible(name, bounds), col(name))
        for name in DURATION_COLUMNS
    ]
    dropped_seconds = sum(coalesce(F.sum(value), lit(0)) for value in dropped_sums)
    return (
        records.groupBy(*DAY_KEY)
        .agg(
            count_distinct("device").alias("devices"),
            count("*").alias("records"),
            *category_sums,
        )
        .groupBy("contract")
        .agg(
            count("*").alias("active_days"),
            count_if(is_shared).alias("shared_days"),
            F.max("devices").alias("peak_devices"),
            F.sum("records").alias("records"),
            sum(map(count, dropped_sums)).alias("dropped_sums"),
            dropped_seconds.try_cast("bigint").alias("dropped_seconds"),
        )
        .filter("dropped_sums > 0")
    )


def faulty_devices(
    records: DataFrame, bounds: tuple[int, int] = PLAUSIBLE_SECONDS_RANGE
) -> DataFrame:
    """Find the set-top boxes that report individual durations outside the plausible daily range."""
    is_fault = ~is_plausible("total_duration", bounds)
    return (
        records.filter("device IS NOT NULL")
        .groupBy("device")
        .agg(
            count("*").alias("records"),
            count_if(is_fault).alias("faults"),
            F.max(when(is_fault, col("log_date"))).alias("last_fault"),
        )
        .filter("faults > 0")
        .withColumn("fault_share", expr("faults / records"))
    )
