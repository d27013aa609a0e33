"""Market-basket mining: frequent itemsets and frequent pairs."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_count_for(support: float, baskets: int) -> int:
    """Least basket count meeting a support fraction, computed exactly."""
    return max(1, ceil(Fraction(str(support)) * baskets))


def frequent_itemsets(basket_items: DataFrame, basket: str, item: str, support: float) -> DataFrame:
    """All item sets contained in at least ``support`` of the baskets.

    ``basket_items`` holds one row per (basket, item), repeats allowed.  The
    mining is Spark's parallel FP-growth; items come back as a sorted array.
    Returns ``items ARRAY, freq BIGINT``.
    """
    baskets = basket_items.groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias("items"))
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, freq bigint")
    min_count = min_count_for(support, n)
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n).fit(baskets)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def frequent_pairs(basket_items: DataFrame, basket: str, item: str, min_baskets: int,
                   left: str = "item_a", right: str = "item_b", count: str = "baskets") -> DataFrame:
    """Unordered item pairs found together in at least ``min_baskets`` baskets.

    A pair can only be frequent when both items are, so items below the
    threshold are removed before pairing (the a-priori rule) and pairs are
    formed only inside a basket, with ``left < right`` in binary order.
    """
    pairs_in = basket_items.select(F.col(basket).alias("_b"), F.col(item).alias("_i")).distinct()
    frequent = (pairs_in.groupBy("_i").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= min_baskets).select("_i"))
    kept = pairs_in.join(frequent, "_i", "left_semi")
    a = kept.alias("a")
    b = kept.alias("b")
    return (a.join(b, (F.col("a._b") == F.col("b._b")) & (F.col("a._i") < F.col("b._i")))
            .groupBy(F.col("a._i").alias(left), F.col("b._i").alias(right))
            .agg(F.count(F.lit(1)).alias(count))
            .where(F.col(count) >= min_baskets))
