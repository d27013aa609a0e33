"""Running totals and maxima that stay balanced when one key holds a large share of the rows.

A window over a key needs all its rows in one task.  Here rows are first dealt by
ranges of key and order, so a busy key covers several ranges.  Each range is added up
on its own, in parallel, and continues from the result of the key's earlier ranges, of
which there is one row per key and range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import fresh_folder

RANGE, BEFORE = "_range", "_before"


def dealt_by_range(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """``df`` with the number of the range of ``columns`` each row lies in, as ``_range``.

    Rows equal in the columns share a range.  The rows are written with their
    ranges, so every later pass sees the same ones.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, "ranges")
    (df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *columns)
     .withColumn(RANGE, F.spark_partition_id()).write.parquet(path))
    return spark.read.parquet(path)


def _running(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column, name: str,
             total: Callable[[str], Column], joined: Callable[[Column, Column], Column]) -> DataFrame:
    rows = dealt_by_range(df.withColumn(name, value), [*keys, *order])
    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys, RANGE).agg(total(name).alias(name))
              .select(*keys, RANGE, total(name).over(earlier).alias(BEFORE)))
    inside = Window.partitionBy(*keys, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn(name, total(name).over(inside)).join(starts, [*keys, RANGE])
            .withColumn(name, joined(F.col(BEFORE), F.col(name))).select(*[c for c in df.columns if c != name], name))


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the key's rows up to and including this one.

    ``order`` should tell a key's rows apart; rows that tie get their places in any
    order.  ``keys`` must not be NULL.
    """
    return _running(df, keys, order, value, name, F.sum, lambda before, own: F.coalesce(before, F.lit(0)) + own)


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column, name: str) -> DataFrame:
    """Add column ``name``: the greatest ``value`` so far among the key's rows, NULL before the first.

    As for ``running_sum``, ``order`` should tell a key's rows apart and ``keys`` must not be NULL.
    """
    return _running(df, keys, order, value, name, F.max, F.greatest)
