"""CSV export of the stored data with recipient-specific headers and category labels."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    when,
)

from viewledger import schema
from viewledger.functions.aggregates import safe_sum
from viewledger.functions.categories import display_name
from viewledger.operators.daily import DAY_KEY
from viewledger.operators.monthly import (
    compute_monthly_statistics,
    compute_monthly_totals,
)
from viewledger.operators.reshape import to_long
from viewledger.sources.tables import CsvFolder, Table

EXPORT_SCHEMAS = {
    "daily": schema.DAILY,
    "long": schema.DAILY_LONG,
    "monthly": schema.MONTHLY_STATISTICS,
}


@dataclass(frozen=True)
class ExportLabels:
    """Map columns to ``headers`` and categories to ``labels``. Unmapped names are unchanged."""

    headers: Mapping[str, str] = field(default_factory=dict)
    labels: Mapping[str, str] = field(default_factory=dict)


# Default export labels: capitalised English headers and Vietnamese category labels.
REPORT_LABELS = ExportLabels(
    {
        "month": "Month",
        "contract": "Contract",
        "log_date": "Date",
        "category": "Category",
        "total_duration": "TotalDuration",
        **{
            column: f"{category}_Duration"
            for category, column in schema.DURATION_COLUMN_BY_CATEGORY.items()
        },
        "taste": "Taste",
        "most_watch": "Most_watch",
    },
    schema.VIETNAMESE_NAMES,
)


def export_daily_table(
    spark: SparkSession,
    source: Table,
    folders: Mapping[str, str],
    export_labels: ExportLabels,
    single_file: bool = False,
) -> DataFrame:
    """Export a daily table as CSV to the daily, long and monthly ``folders``. Idempotent.

    Returns control totals per export, period and heading, computed from the written files.
    """
    outputs = {
        name: CsvFolder(
            folders[name], export_schema, single_file, headers=export_labels.headers
        )
        for name, export_schema in EXPORT_SCHEMAS.items()
    }
    daily_df = source.read(spark)
    long_df = to_long(daily_df, DAY_KEY).filter("total_duration IS NOT NULL")
    outputs["daily"].overwrite(daily_df)
    outputs["long"].overwrite(
        long_df.withColumn("category", display_name(names=export_labels.labels))
    )
    outputs["monthly"].overwrite(
        compute_monthly_statistics(compute_monthly_totals(daily_df))
    )

    headers = {
        name: export_labels.headers.get(column, column)
        for name, column in schema.DURATION_COLUMN_BY_CATEGORY.items()
    }
    labels = lit([export_labels.labels.get(name, name) for name in schema.CATEGORIES])
    headings = when(col("export_name") == "long", labels).otherwise(
        lit([*headers.values()])
    )

    def read_as_long(name: str, period_column: str) -> DataFrame:
        df = outputs[name].read(spark)
        if name != "long":
            df = to_long(df, ["contract", period_column])
            df = df.withColumn("category", display_name(names=headers))
        return df.withColumn("export_name", lit(name))

    exported_df = (
        read_as_long("daily", "log_date")
        .unionByName(read_as_long("long", "log_date"))
        .unionByName(read_as_long("monthly", "month"), allowMissingColumns=True)
    )
    return _compute_control_totals(
        exported_df.filter("total_duration IS NOT NULL"), headings
    )


def _compute_control_totals(exported_df: DataFrame, headings: Column) -> DataFrame:
    """Count rows and distinct contracts and sum durations per export, period and heading.

    A distinct count per heading would shuffle nearly every row. Instead, a single pass uses two
    grouping sets: totals per heading, and a bitmask of headings per contract. Each contract is
    then shuffled once per period, regardless of how many categories it watched.

    A ``category`` that is not in its export's ``headings`` is reported under a null heading.
    """
    period_key = ("export_name", "month", "log_date")
    grouped_df = (
        exported_df.withColumn(
            "place", array_position(headings, col("category")).cast("int")
        )
        .groupingSets(
            [[*period_key, "place"], [*period_key, "contract"]],
            *period_key,
            "place",
            "contract",
        )
        .agg(
            count("*").alias("entries"),
            safe_sum("total_duration").alias("total_seconds"),
            expr("bit_or(shiftleft(1, place)) AS places"),
        )
    )
    return (
        grouped_df.withColumn("bit", explode(lit([*range(len(schema.CATEGORIES) + 1)])))
        .filter("getbit(places, bit) = 1")
        .groupBy(*period_key, "bit")
        .agg(
            expr("max(entries) FILTER (WHERE place IS NOT NULL) AS entries"),
            count("contract").alias("contracts"),
            expr(
                "max(total_seconds) FILTER (WHERE place IS NOT NULL) AS total_seconds"
            ),
        )
        .withColumn("period", expr("coalesce(month, string(log_date))"))
        .withColumn("heading", get(headings, col("bit") - 1))
        .select(
            "export_name", "period", "heading", "entries", "contracts", "total_seconds"
        )
    )
