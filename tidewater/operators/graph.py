"""Iterative graph algorithms on edge DataFrames.

Every algorithm is a loop of joins and aggregates; each round's result is
written as Parquet to a new folder under the shared folder and read back, so
the next round starts from a plain scan: neither the lineage nor the logical
plan grows with the number of rounds, and a lost executor only costs the
current round.  The driver sees one
small number per round (whether anything changed), never the graph.

Edges are ``src, dst`` (plus ``length`` where weighted); nodes are ``node``.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import fresh_folder


def _cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared folder and continue from its scan."""
    spark = df.sparkSession
    path = fresh_folder(spark, "graph-round")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bfs_hops(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Least number of edges from any source to every reachable node.

    ``sources`` has a ``node`` column; they get 0 hops.  Each round expands
    only the newest frontier and drops nodes already reached.
    """
    reached = [_cut(sources.select("node").distinct().withColumn("hops", F.lit(0)))]
    frontier = reached[0]
    e = edges.select("src", "dst").distinct()
    for level in itertools.count(1):
        seen = reached[0]
        for part in reached[1:]:
            seen = seen.unionByName(part)
        step = (frontier.join(e, frontier["node"] == e["src"])
                .select(F.col("dst").alias("node")).distinct()
                .join(seen.select("node"), "node", "left_anti")
                .withColumn("hops", F.lit(level)))
        step = _cut(step)
        if step.isEmpty():
            break
        reached.append(step)
        frontier = step
    out = reached[0]
    for part in reached[1:]:
        out = out.unionByName(part)
    return out


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Undirected components labelled by their least node in binary order.

    Contraction: each round every node goes into the first one among itself and
    its neighbours, in the order of their hashes.  Only edges between what is left
    go on to the next round, so all rounds together look at little more than the
    edges themselves, and a long path takes few rounds.
    """
    def place(column: str):
        return F.struct(F.xxhash64(column).alias("place"), F.col(column).alias("node"))

    left = _cut(edges.where("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    steps = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        first = both.groupBy(F.col("src").alias("node")).agg(F.min(place("dst")).alias("_first"))
        steps.append(_cut(first.select("node", F.least("_first", place("node"))["node"].alias("into"))))
        ends = [steps[-1].toDF(end, f"_{end}") for end in ("src", "dst")]
        left = _cut(left.join(ends[0], "src").join(ends[1], "dst").where("_src <> _dst")
                    .select(F.least("_src", "_dst").alias("src"), F.greatest("_src", "_dst").alias("dst")).distinct())
    nodes = nodes.select("node").distinct()
    if not steps:
        return _cut(nodes.withColumn("component", F.col("node")))
    found = steps.pop()
    while steps:
        found = _cut(steps.pop().join(found.toDF("into", "_last"), "into", "left")
                     .select("node", F.coalesce("_last", "into").alias("into")))
    least = found.groupBy("into").agg(F.min("node").alias("component"))
    return _cut(nodes.join(found.join(least, "into").select("node", "component"), "node", "left")
                .select("node", F.coalesce("component", "node").alias("component")))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-10) -> DataFrame:
    """PageRank with dangling-node mass spread evenly; ranks sum to 1.

    ``PR(v) = (1-d)/N + d * (sum over u->v of PR(u)/out(u) + dangling/N)``,
    iterated until the L1 change is below ``tol``.  Distinct edges count once.
    """
    nodes = _cut(nodes.select("node").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("pagerank", F.lit(0.0).cast("double"))
    e = edges.select("src", "dst").distinct()
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    weighted = _cut(e.join(outdeg, "src").select("src", "dst", (1.0 / F.col("_out")).alias("_w")))
    sinks = _cut(nodes.join(outdeg, nodes["node"] == outdeg["src"], "left_anti"))
    ranks = _cut(nodes.withColumn("pagerank", F.lit(1.0 / n)))
    while True:
        contrib = (weighted.join(ranks, weighted["src"] == ranks["node"])
                   .groupBy(weighted["dst"].alias("node"))
                   .agg(F.sum(F.col("pagerank") * F.col("_w")).alias("_in")))
        dangling = ranks.join(sinks, "node").agg(F.coalesce(F.sum("pagerank"), F.lit(0.0))).scalar()
        new = (nodes.join(contrib, "node", "left")
               .select("node", (F.lit((1.0 - damping) / n)
                                + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0)) + dangling / F.lit(n)))
                       .alias("pagerank")))
        new = _cut(new.join(ranks.withColumnRenamed("pagerank", "_old"), "node")
                   .withColumn("_delta", F.abs(F.col("pagerank") - F.col("_old"))).drop("_old"))
        delta = new.agg(F.sum("_delta")).first()[0] or 0.0
        ranks = new.drop("_delta")
        if delta < tol:
            break
    return ranks


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Least total ``length`` from any source to every reachable node.

    Bellman-Ford restricted to the nodes improved in the previous round;
    lengths must be non-negative.  Returns ``node, distance`` (BIGINT).
    """
    e = _cut(edges.select("src", "dst", F.col("length").cast("bigint").alias("length")))
    dist = _cut(sources.select("node").distinct().withColumn("distance", F.lit(0).cast("bigint")))
    frontier = dist
    while True:
        offered = (frontier.join(e, frontier["node"] == e["src"])
                   .groupBy(e["dst"].alias("node"))
                   .agg(F.min(F.col("distance") + F.col("length")).alias("_cand")))
        improved = _cut(offered.join(dist, "node", "left")
                        .where(F.col("distance").isNull() | (F.col("_cand") < F.col("distance")))
                        .select("node", F.col("_cand").alias("distance")))
        if improved.isEmpty():
            break
        dist = _cut(dist.join(improved.select("node"), "node", "left_anti").unionByName(improved))
        frontier = improved
    return dist


def earliest_arrivals(legs: DataFrame, start: DataFrame, change: int) -> DataFrame:
    """Earliest time at which each node can be reached over scheduled legs.

    ``legs`` has ``src, dst, departs, arrives`` and ``start`` one row ``node, time``;
    times are whole numbers.  The first leg leaves at ``time`` or later, each further
    one at least ``change`` after the arrival before it.  A round looks only at legs
    that leave improved nodes before the time from which they were known to be
    caught, so no leg is taken twice.  Returns ``node, time``.
    """
    legs = _cut(legs)
    reached = _cut(start.select("node", "time", F.col("time").alias("ready")))
    frontier = reached.withColumn("known", F.lit(None).cast("bigint"))
    while True:
        caught = (legs.join(frontier, (legs["src"] == frontier["node"]) & (F.col("departs") >= F.col("ready"))
                            & (F.col("known").isNull() | (F.col("departs") < F.col("known"))))
                  .groupBy(F.col("dst").alias("node")).agg(F.min("arrives").alias("_time")))
        frontier = _cut(caught.join(reached, "node", "left").where(F.col("time").isNull() | (F.col("_time") < F.col("time")))
                        .select("node", F.col("_time").alias("time"), (F.col("_time") + change).alias("ready"), F.col("ready").alias("known")))
        if frontier.isEmpty():
            return reached.select("node", "time")
        reached = _cut(reached.join(frontier.select("node"), "node", "left_anti").unionByName(frontier.drop("known")))
