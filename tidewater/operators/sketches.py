"""Approximate aggregates with stated error bounds, all mergeable map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir

# percentile_approx accuracy: the rank error is at most n / accuracy
QUANTILE_ACCURACY = 10_000


def group_quantiles(df: DataFrame, group: Sequence[str], value: Column | str,
                    quantiles: dict[str, float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of ``value`` per group, one column per name.

    NULL values are ignored and groups without a value are absent.  Spark
    merges per-task quantile summaries, so a very large group costs no more
    than its summaries.
    """
    v = F.col(value) if isinstance(value, str) else value
    names = list(quantiles)
    probs = F.array(*[F.lit(float(quantiles[n])) for n in names])
    agg = (df.where(v.isNotNull()).groupBy(*group)
           .agg(F.percentile_approx(v, probs, accuracy).alias("_q")))
    return agg.select(*group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def group_distinct_estimate(df: DataFrame, group: Sequence[str], value: Column | str,
                            name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per group (relative std. error ``rsd``)."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*group).agg(F.approx_count_distinct(v, rsd).alias(name))


def heavy_hitters(df: DataFrame, key: str, share: float, count: str = "approx_count") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    Counts are exact: a grouped count is already distributed and merged
    map-side.  The per-key counts are checkpointed to the shared folder, so
    the input is read once; the total is a scalar subquery over them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias(count)).checkpoint(eager=True)
    total = per_key.agg(F.sum(count)).scalar()
    return per_key.where(F.col(count) >= F.lit(share) * total)
