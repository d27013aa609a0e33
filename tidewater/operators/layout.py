"""Partition layout: spreading rows and profiling how they are spread."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_round_robin(df: DataFrame, n: int) -> DataFrame:
    """Round-robin shuffle into ``n`` partitions, balanced whatever the key skew."""
    return df.repartition(n)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition as ``partition_id, rows``."""
    return (df.select(F.spark_partition_id().alias("partition_id"))
            .groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows")))


def partition_count(df: DataFrame) -> int:
    """Number of partitions of the DataFrame's current plan."""
    return df.rdd.getNumPartitions()


@contextmanager
def cached(df: DataFrame):
    """Cache ``df`` for several reports and release it afterwards."""
    df.cache()
    try:
        yield df
    finally:
        df.unpersist()
