"""Random sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_group(df: DataFrame, group: str, fraction: float, seed: int,
                    fractions: dict[str, float] | None = None) -> DataFrame:
    """Keep each row independently with its group's probability.

    ``fractions`` overrides ``fraction`` for named groups.  The coin is a hash of
    the seed and the row's place in its file, so the same files and seed give the
    same sample however the scan is split.  ``df`` must come straight from files.
    """
    p = F.lit(float(fraction))
    if fractions:
        table = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
        p = F.coalesce(table[F.col(group)], p)
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.shiftrightunsigned(place, 11) / float(1 << 53) < p)
