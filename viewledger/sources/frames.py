"""Helpers for creating small DataFrames and conforming DataFrames to a schema."""

from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@cache
def parse_schema(schema: str) -> StructType:
    """Parse a DDL schema string such as ``contract string, log_date date``."""
    return StructType.fromDDL(schema)


def get_schema_ddl(df: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to the declared types."""
    return df.selectExpr(
        *[
            f"cast(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in parse_schema(schema)
        ]
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows.

    Converting through Arrow embeds the rows in the query plan, so Spark has size statistics
    and needs no Python worker to read them.
    """
    spark_schema = parse_schema(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
