"""Joins on time that never pair all rows of a key: the latest earlier match, and counts within intervals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.running import running_max, running_sum


def latest_match(df: DataFrame, events: DataFrame, keys: Sequence[str], time: str, name: str) -> DataFrame:
    """Add column ``name``: the latest ``time`` of an event with the same keys, not after the row's own; NULL if none.

    Only distinct times per key are compared: sorted together, each asked time takes the
    greatest event time so far.  So repeated rows on either side cost nothing.
    """
    points = (events.select(*keys, time, F.col(time).alias(name), F.lit(False).alias("_asked"))
              .unionByName(df.select(*keys, time, F.lit(None).cast(events.schema[time].dataType).alias(name), F.lit(True).alias("_asked")))
              .groupBy(*keys, time).agg(F.max(name).alias(name), F.max("_asked").alias("_asked")))
    found = running_max(points, keys, [time], F.col(name), name).where("_asked").drop("_asked")
    return df.join(found, [*keys, time], "left")


def count_between(asked: DataFrame, events: DataFrame, keys: Sequence[str], time: str, after: int, until: int,
                  name: str) -> DataFrame:
    """Add column ``name`` to distinct ``keys, time``: events from ``time + after`` to ``time + until``, both included.

    ``time`` is a whole number.  An interval's count is the difference of the key's running
    counts at its two ends, so a busy key never produces pairs.
    """
    def ends(at: int, sign: int) -> DataFrame:
        return asked.select(*keys, (F.col(time) + at).alias("_at"), F.col(time).alias("_asked"), F.lit(sign).alias("_sign"),
                            F.lit(0).cast("bigint").alias("_n"))
    counted = (events.groupBy(*keys, F.col(time).alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
               .select(*keys, "_at", F.lit(None).cast("bigint").alias("_asked"), F.lit(0).alias("_sign"), "_n"))
    points = ends(until, 1).unionByName(ends(after - 1, -1)).unionByName(counted)
    # at one time, events come before the ends that include them
    so_far = running_sum(points, keys, ["_at", F.abs("_sign"), "_asked", "_sign"], F.col("_n"), "_n")
    return (so_far.where("_sign != 0").groupBy(*keys, F.col("_asked").alias(time))
            .agg(F.sum(F.col("_sign") * F.col("_n")).alias(name)))


def funnel(events: DataFrame, key: str, time: str, steps: Sequence[tuple[str, Column]]) -> DataFrame:
    """For each key that takes the first step: the time of each step, named after it; NULL for steps not reached.

    A step's time is the earliest one of a fitting event that isn't before the step ahead of it.
    Each step is an aggregate joined with the key's times so far, so no key's events come together.
    """
    def first(found: DataFrame, step: tuple[int, tuple[str, Column]]) -> DataFrame:
        name, fits = step[1]
        ahead = steps[step[0] - 1][0]
        later = (events.where(fits).select(key, F.col(time).alias(name)).join(found.select(key, ahead), key)
                 .where(F.col(name) >= F.col(ahead)).groupBy(key).agg(F.min(name).alias(name)))
        return found.join(later, key, "left")
    name, fits = steps[0]
    start = events.where(fits & F.col(key).isNotNull()).groupBy(key).agg(F.min(time).alias(name))
    return reduce(first, list(enumerate(steps))[1:], start)
