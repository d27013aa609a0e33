"""Rendezvous hashing of records over weighted shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.rows import FILE_ID, ROW_ID, identified, saved


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, ``0 .. len(weights) - 1``, that wins the key.

    Each shard draws a number from the hash of the key and its own index and
    bids ``weight / -ln(draw)``; the highest bid wins, the lower index on a tie.
    A shard's bids do not depend on the others, so appending a shard moves keys
    only into the new one, and a share of keys equal to its part of the weight.
    A NULL key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    named = F.coalesce(key.cast("string"), F.lit("\x00null"))
    bids = []
    for shard, weight in enumerate(weights):
        draw = (F.shiftrightunsigned(F.xxhash64(named, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        bids.append(F.struct((F.lit(float(weight)) / -F.log(draw)).alias("bid"),
                             F.lit(-shard).alias("shard")))
    return (-F.array_max(F.array(*bids))["shard"]).cast("int")


def assign_shards(docs: DataFrame, key: str = "doc_id", weights: Sequence[float] = (1.0,) * 16,
                  shard: str = "shard") -> DataFrame:
    """``docs`` with a ``shard`` column; no row moves, none is dropped.

    An existing column of that name is replaced.  An empty table gives an empty table.
    """
    return docs.withColumn(shard, rendezvous_shard(docs[key], weights))


def number_in_shard(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in file order.

    Rows are counted per shard and input file, the counts are summed up to each
    file's first number, and rows are ranked only inside a block of one file.
    No task sorts more than a block of ``1 << 20`` rows of one file, however many
    rows share a key or a shard.
    """
    block = ["_block_file", "_block"]
    rows = identified(rows, "shard-rows").withColumn(
        "_block", F.shiftright(ROW_ID, 20)).withColumnRenamed(FILE_ID, "_block_file")
    before = Window.partitionBy("_s").orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(F.col(shard).alias("_s"), *block).agg(F.count(F.lit(1)).alias("_n"))
              .select("_s", F.col("_block_file").alias("_f"), F.col("_block").alias("_b"),
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    starts = saved(starts, "shard-starts")
    rank = F.row_number().over(Window.partitionBy(shard, *block).orderBy(ROW_ID)) - 1
    return (rows.withColumn("_rank", rank)
            .join(starts, (F.col(shard) == F.col("_s")) & (F.col("_block_file") == F.col("_f"))
                  & (F.col("_block") == F.col("_b")))
            .withColumn(slot, (F.col("_start") + F.col("_rank")).cast("bigint"))
            .drop("_s", "_f", "_b", "_start", "_rank", ROW_ID, *block))


def document_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Where each document goes among equal shards, and where with one shard more.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; NULL text has
    none), ``text_crc32``, ``law`` (always ``key``: id and shard count decide),
    ``shard``, ``slot`` (place in the shard) and ``grown_shard``.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
    return (number_in_shard(saved(placed, "shards"))
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
