"""Tests that prefix sums computed over multi-level buckets match a plain window function."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparison import to_multiset
from viewledger.llm.offsets import hash_bucket, with_offset


@pytest.mark.parametrize("sizes", [[], [10], [10, 10**9]])
def test_offsets_are_independent_of_bucketing(spark, sizes):
    source_expr = "if(id % 3 = 0, NULL, id % 7) AS source"
    df = spark.range(0, 2000, 1, 2).selectExpr(
        source_expr, "xxhash64(id) AS lot", "id % 5 AS size"
    )
    buckets = [hash_bucket(col("lot"), size) for size in sizes]
    offsets_df = with_offset(df, "start", col("size"), col("source"), buckets, ["lot"])
    running_total = F.sum("size").over(Window.partitionBy("source").orderBy("lot"))
    assert to_multiset(offsets_df) == to_multiset(
        df.withColumn("start", running_total - col("size"))
    )
