"""Top-k and ranking operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order) numbered 1..k.

    ``orderBy(...).limit(k)`` is planned as a per-task top-k followed by a
    merge of at most k rows per task, so no stage sorts the whole input.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so a large group ships at most k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                rank: str = "rank") -> DataFrame:
    """SQL ``rank()``: 1 plus the number of rows of the group strictly before."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.rank().over(w))
