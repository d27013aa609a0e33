"""Duplicate handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicates_with_copies(df: DataFrame, columns: Sequence[str] | None = None,
                           copies: str = "copies") -> DataFrame:
    """One row per distinct row occurring at least twice, with its count.

    Rows compare on ``columns`` (all by default) with NULL equal to NULL, the
    grouping semantics of ``groupBy``.  Partial counts are taken map-side, so a
    row repeated many times costs one shuffled record per task.
    """
    cols = list(columns) if columns else df.columns
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies))
            .where(F.col(copies) >= 2))


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole row of each key (NULL is one too), though its rows may differ in other columns.

    The row with the least hash stays, so reruns agree.  The choice is an aggregate of
    fixed width that is combined before the shuffle; the input is never sorted by key.
    """
    rows = df.withColumn("_hash", F.xxhash64(*df.columns))
    least = rows.groupBy(*keys).agg(F.min("_hash").alias("_least")).select("_least", *[F.col(k).alias(f"_key_{k}") for k in keys])
    same = F.col("_hash") == F.col("_least")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return rows.join(least.hint("shuffle_hash"), same, "left_semi").drop("_hash").distinct()
