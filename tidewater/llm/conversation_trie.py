"""The prefix trie of conversations, built for all depths in a logarithmic number of rounds.

Each round cuts the sequences that it gets at half their depth.  Sequences with the
same first half share a node there, named after its smallest member.  The first
halves, one for each name, form an upper trie, and the second halves form a forest
whose roots are the new nodes.  The next round works on all of these at once.  So
each depth is named in one round: the depths that are odd multiples of 2^t by the round
that cuts after 2^t turns.  Totals of subtrees are then grafted upward, in the
opposite order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import saved, word_count
from tidewater.operators.running import running_sum

HASHES = ("_a", "_b")
TOTALS = ("n_leaves", "saved_tokens")
NODE = ("conv_id", "depth")


def turn_keys(conversations: DataFrame) -> DataFrame:
    """Turns as ``conv_id, position, _a, _b, words``: place from 1, two hashes of role and text, words of the text.

    Turns are ordered by ``turn``, NULL first, and equal ones by their hashes.  A NULL role
    or text counts as empty.  Turns without a ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    keys = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
        *[F.xxhash64(F.lit(i), role, text).alias(c) for i, c in enumerate(HASHES)], word_count(text).alias("words"))
    order = [F.col("turn").asc_nulls_first(), *HASHES]
    return running_sum(keys, ["conv_id"], order, F.lit(1).cast("bigint"), "position").drop("turn")


def forked(turns: DataFrame, group: int = 20, shared: int = 4) -> tuple[DataFrame, DataFrame]:
    """Let conversations start with turns of their group's first, as answers sampled from one prompt do.

    Conversation ``c`` takes its first ``crc32(c) % shared`` turns from ``c - c % group``, as
    far as that has them, and goes on with its own.  Returns the turns, and all conversations
    as ``conv_id, length``, which may be 0.
    """
    base = F.col("conv_id") - F.pmod("conv_id", F.lit(group))
    heads = turns.where((F.col("conv_id") == base) & (F.col("position") < shared)).withColumnRenamed("conv_id", "_base")
    convs = (turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("_own")).withColumn("_base", base)
             .withColumn("_shared", F.crc32(F.col("conv_id").cast("string").cast("binary")) % shared)
             .join(heads.groupBy("_base").agg(F.count(F.lit(1)).alias("_heads")), "_base", "left")
             .withColumn("_taken", F.least("_shared", F.coalesce("_heads", F.lit(0)))))
    convs = saved(convs.withColumn("length", F.col("_taken") + F.greatest(F.col("_own") - F.col("_shared"), F.lit(0))), "forks")
    rest = ["position", *HASHES, "words"]
    taken = convs.join(heads, "_base").where("position <= _taken").select("conv_id", *rest)
    own = (turns.join(convs, "conv_id").where("position > _shared")
           .withColumn("position", F.col("position") - F.col("_shared") + F.col("_taken")).select("conv_id", *rest))
    return taken.unionByName(own), convs.select("conv_id", "length")


def _named(items: DataFrame, half: int) -> DataFrame:
    """Name the node after ``half`` more turns of each sequence that has them.

    Returns ``seq, lo, depth, name, root, n_convs, words, ends``.  Only a minimum and a sum
    per node are shuffled, however many sequences share it.
    """
    cut = F.col("position") == F.col("lo") + half
    first = (items.where(F.col("position") <= F.col("lo") + half).groupBy("seq", "lo")
             .agg(F.max("root").alias("root"), F.max("weight").alias("weight"), F.count(F.lit(1)).alias("_n"),
                  *[F.bit_xor(F.xxhash64(F.lit(i), "position", *HASHES)).alias(c) for i, c in enumerate(HASHES)],
                  F.max(F.when(cut, F.col("words"))).alias("words"), F.bool_or(cut & F.col("last")).alias("ends"))
             .where(F.col("_n") == half))
    key = ["root", "lo", *HASHES]
    names = first.groupBy(*key).agg(F.min("seq").alias("name"), F.sum("weight").alias("n_convs"))
    return first.join(names, key).select("seq", "lo", (F.col("lo") + half).alias("depth"), "name", "root", "n_convs",
                                         "words", "ends")


def build(turns: DataFrame, convs: DataFrame) -> tuple[list[DataFrame], int]:
    """All rounds' names, those that cut after 1, 2, 4, ... turns in this order, and the root's name."""
    root, longest = convs.agg(F.min("conv_id"), F.max("length")).first()
    items = turns.join(convs, "conv_id").select(
        F.lit(root).cast("bigint").alias("root"), F.lit(0).cast("bigint").alias("lo"), F.col("conv_id").alias("seq"),
        F.lit(1).cast("bigint").alias("weight"), "position", *HASHES, "words", (F.col("position") == F.col("length")).alias("last"))
    items, rounds = saved(items, "trie-turns"), []
    for level in reversed(range(max(1, longest or 0).bit_length())):
        half = 1 << level
        rounds.insert(0, saved(_named(items, half), f"trie-names-{level}"))
        if level:
            at = items.join(rounds[0].select("seq", "lo", "name", "n_convs"), ["seq", "lo"], "left")
            cut = F.col("lo") + half
            upper = (at.where((F.col("position") < cut) & (F.col("name").isNull() | (F.col("name") == F.col("seq"))))
                     .withColumn("weight", F.coalesce("n_convs", "weight")))
            lower = at.where(F.col("position") > cut).withColumn("root", F.col("name")).withColumn("lo", cut)
            items = saved(upper.unionByName(lower).select(*items.columns), f"trie-halves-{level}")
    return rounds, root


def _sums(parts: list[DataFrame], *more: Column) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*NODE).agg(
        *[F.sum(c).alias(c) for c in TOTALS], *more)


def grafted(nodes: DataFrame, rounds: list[DataFrame]) -> DataFrame:
    """Sums of ``n_leaves`` and ``saved_tokens`` over each node's whole subtree.

    ``nodes`` also has the ``level`` and ``root`` of each node.  First every forest sends its
    sums to the node that it hangs from.  Then, from the highest cut down, the full totals at
    a cut go to the nodes halfway above it, so each node sends one row per level at most.
    """
    up, sent = [], []
    for level in range(len(rounds) + 1):
        own = nodes.where(F.col("level") == level)
        got = [m.where(F.col("depth") % (1 << level + 1) == 1 << level if level < len(rounds) else F.col("depth") == 0)
               for m in sent]
        up.append(saved(_sums([own, *got], F.max("root").alias("root")), f"trie-up-{level}"))
        sent.append(up[-1].where("depth > 0").select(F.col("root").alias("conv_id"), (F.col("depth") - (1 << level)).alias("depth"), *TOTALS))
    full = [up[-1].drop("root")]
    for level in reversed(range(len(rounds))):
        above = rounds[level].select(F.col("seq").alias("conv_id"), (F.col("depth") + (1 << level)).alias("depth"), "name")
        down = reduce(DataFrame.unionByName, full).join(above, list(NODE)).select(
            F.col("name").alias("conv_id"), (F.col("depth") - (1 << level)).alias("depth"), *TOTALS)
        full.append(saved(_sums([up[level].drop("root"), down]), f"trie-full-{level}"))
    return reduce(DataFrame.unionByName, full)


def member_hashes(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids that end there, ascending and joined by commas, as ``ends_sha256``.

    Ids stream through the hash in order, so a node with very many needs no memory for them.
    """
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(node, digest):
            return pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in node] + [pa.array([digest.hexdigest()])],
                                              [*NODE, "ends_sha256"])
        last, digest = None, None
        for batch in batches:
            for name, depth, seq in zip(*(c.to_pylist() for c in batch.columns)):
                if (name, depth) == last:
                    digest.update(b",%d" % seq)
                    continue
                if last:
                    yield out(last, digest)
                last, digest = (name, depth), hashlib.sha256(b"%d" % seq)
        if last:
            yield out(last, digest)
    order = [*NODE, "seq"]
    return (ends.select(*order).repartition(*NODE).sortWithinPartitions(*order)
            .mapInArrow(hashed, "conv_id bigint, depth bigint, ends_sha256 string"))


def prefix_trie(turns: DataFrame, convs: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    A node is named by its smallest member and its depth.  ``n_convs`` counts the members,
    ``n_children`` the nodes one turn deeper, ``n_leaves`` the childless nodes below or at it.
    ``saved_tokens`` are the words that storing each shared turn once saves at and below it.
    ``ends_sha256`` identifies the members that end there.  No conversations give no rows.
    """
    rounds, root = build(turns, convs)
    if root is None:
        return turns.sparkSession.createDataFrame([], "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
                                                      "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")
    top = convs.agg(F.lit(root).cast("bigint").alias("conv_id"), F.lit(0).cast("bigint").alias("depth"),
                    F.lit(None).cast("bigint").alias("root"), F.count(F.lit(1)).alias("n_convs"),
                    F.lit(0).cast("bigint").alias("words"), F.lit(len(rounds)).alias("level"))
    named = [r.where("seq = name").select(F.col("name").alias("conv_id"), "depth", "root", "n_convs", "words", F.lit(i).alias("level"))
             for i, r in enumerate(rounds)]
    nodes = reduce(DataFrame.unionByName, named, top)
    before = rounds[0].select(F.col("seq").alias("conv_id"), (F.col("depth") + 1).alias("depth"), F.col("name").alias("_before"))
    nodes = saved(nodes.join(before, list(NODE), "left").withColumn("parent_conv_id", F.coalesce("_before", "root")), "trie-nodes")
    children = (nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = saved(nodes.join(children, list(NODE), "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint")))
                  .withColumn("n_leaves", (F.col("n_children") == 0).cast("bigint"))
                  .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")), "trie-values")
    totals = grafted(nodes.select(*NODE, "root", "level", *TOTALS), rounds)
    ends = reduce(DataFrame.unionByName, [r.where("ends").select(F.col("name").alias("conv_id"), "depth", "seq") for r in rounds],
                  convs.where("length = 0").select(F.lit(root).cast("bigint").alias("conv_id"), F.lit(0).cast("bigint").alias("depth"),
                                                   F.col("conv_id").alias("seq")))
    none = hashlib.sha256().hexdigest()
    return (nodes.drop(*TOTALS).join(totals, list(NODE)).join(member_hashes(ends), list(NODE), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *TOTALS,
                    F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256")))


def forked_trie(conversations: DataFrame) -> DataFrame:
    """The trie of conversations that share first turns with others of their group (see ``forked``)."""
    turns = saved(turn_keys(conversations), "turns")
    return prefix_trie(*forked(turns))
