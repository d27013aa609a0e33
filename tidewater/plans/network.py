"""The route network: airports as nodes, distinct (ORIGIN, DEST) pairs as directed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.graph import bfs_hops, connected_components, pagerank, shortest_paths
from tidewater.operators.ranking import top_k
from tidewater.session import table

FLIGHTS = "flight_times"


def route_edges(flights: DataFrame) -> DataFrame:
    """Distinct directed edges ``src, dst`` (rows without a destination are no edge)."""
    return (flights.where(F.col("DEST").isNotNull())
            .select(F.col("ORIGIN").alias("src"), F.col("DEST").alias("dst")).distinct())


def weighted_route_edges(flights: DataFrame) -> DataFrame:
    """Edges with ``length``, the least non-null distance flown on them; unusable edges dropped."""
    return (flights.where(F.col("DEST").isNotNull() & F.col("DISTANCE").isNotNull())
            .groupBy(F.col("ORIGIN").alias("src"), F.col("DEST").alias("dst"))
            .agg(F.min("DISTANCE").alias("length")))


def airports(flights: DataFrame) -> DataFrame:
    """Every code seen as an origin or as a non-null destination, as ``node``."""
    return (flights.select(F.col("ORIGIN").alias("node"))
            .unionByName(flights.where(F.col("DEST").isNotNull()).select(F.col("DEST").alias("node")))
            .distinct())


def busiest_origin(flights: DataFrame) -> DataFrame:
    """The origin with the most rows (ties to the least code) as a one-row ``node`` frame."""
    counts = flights.groupBy("ORIGIN").agg(F.count(F.lit(1)).alias("_n"))
    return top_k(counts, [F.col("_n").desc(), F.col("ORIGIN").asc()], 1).select(F.col("ORIGIN").alias("node"))


def flight_route_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports reachable from the busiest origin with the fewest legs."""
    flights = table(spark, data_dir, FLIGHTS).select("ORIGIN", "DEST")
    hops = bfs_hops(route_edges(flights), busiest_origin(flights))
    return hops.select(F.col("node").alias("airport"), F.col("hops").cast("int"))


def flight_shortest_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least total distance from the busiest origin to every airport reachable over usable edges."""
    flights = table(spark, data_dir, FLIGHTS).select("ORIGIN", "DEST", "DISTANCE")
    dist = shortest_paths(weighted_route_edges(flights), busiest_origin(flights))
    return dist.select(F.col("node").alias("airport"), F.col("distance").alias("total_distance"))


def flight_route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected parts of the network ignoring direction, labelled by their least code."""
    flights = table(spark, data_dir, FLIGHTS).select("ORIGIN", "DEST")
    comp = connected_components(airports(flights), route_edges(flights))
    return comp.select(F.col("node").alias("airport"), "component")


def flight_airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of airports over the directed network (damping 0.85, dangling mass spread)."""
    flights = table(spark, data_dir, FLIGHTS).select("ORIGIN", "DEST")
    ranks = pagerank(airports(flights), route_edges(flights))
    return ranks.select(F.col("node").alias("airport"), "pagerank")


_GRAPH_CTE = """
e AS (SELECT DISTINCT ORIGIN AS src, DEST AS dst FROM flight_times WHERE DEST IS NOT NULL),
nodes AS (SELECT ORIGIN AS node FROM flight_times UNION SELECT DEST FROM flight_times WHERE DEST IS NOT NULL),
s AS (SELECT ORIGIN AS node FROM flight_times GROUP BY ORIGIN ORDER BY count(*) DESC, ORIGIN LIMIT 1)
"""
FLIGHT_ROUTE_REACHABILITY_SQL = "WITH RECURSIVE" + _GRAPH_CTE + """,
r(node, hops) AS (
  SELECT node, 0 FROM s
  UNION
  SELECT e.dst, r.hops + 1 FROM r JOIN e ON r.node = e.src WHERE r.hops < (SELECT count(*) FROM nodes))
SELECT node AS airport, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY node
"""
FLIGHT_ROUTE_COMPONENTS_SQL = "WITH RECURSIVE" + _GRAPH_CTE + """,
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
c(node, reach) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT c.node, u.b FROM c JOIN u ON c.reach = u.a)
SELECT node AS airport, min(reach) AS component FROM c GROUP BY node
"""
