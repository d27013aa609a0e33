import heapq

import numpy as np
import pytest

from tests.oracle import assert_same_rows
from tidewater.operators import graph
from tidewater.plans import network as N
from tidewater.session import table


@pytest.mark.parametrize("job,sql", [(N.flight_route_reachability, N.FLIGHT_ROUTE_REACHABILITY_SQL),
                                     (N.flight_route_components, N.FLIGHT_ROUTE_COMPONENTS_SQL)],
                         ids=["reachability", "components"])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def _graph(spark, data_dir):
    f = table(spark, data_dir, N.FLIGHTS).toPandas()
    nodes = sorted(set(f.ORIGIN) | set(f.DEST.dropna()))
    e = f.dropna(subset=["DEST"])
    counts = f.groupby("ORIGIN").size()
    top = counts.max()
    source = min(k for k, v in counts.items() if v == top)
    return f, nodes, e, source


def test_shortest_distances_match_dijkstra(spark, odd_dir):
    f, nodes, e, source = _graph(spark, odd_dir)
    w = e.dropna(subset=["DISTANCE"]).groupby(["ORIGIN", "DEST"]).DISTANCE.min()
    adj = {}
    for (a, b), d in w.items():
        adj.setdefault(a, []).append((b, int(d)))
    best = {source: 0}
    heap = [(0, source)]
    while heap:
        d, v = heapq.heappop(heap)
        if d > best.get(v, float("inf")):
            continue
        for u, l in adj.get(v, []):
            if d + l < best.get(u, float("inf")):
                best[u] = d + l
                heapq.heappush(heap, (d + l, u))
    got = {r.airport: r.total_distance for r in N.flight_shortest_distances(spark, odd_dir).collect()}
    assert got == best


@pytest.mark.parametrize("which", ["sf0001", "sf001"])
def test_pagerank_matches_power_iteration(spark, request, which):
    data_dir = request.getfixturevalue(which)
    f, nodes, e, _ = _graph(spark, data_dir)
    idx = {n: i for i, n in enumerate(nodes)}
    edges = {(a, b) for a, b in zip(e.ORIGIN, e.DEST)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    pr = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n) + 0.85 * pr[out == 0].sum() / n
        for a, b in edges:
            new[idx[b]] += 0.85 * pr[idx[a]] / out[idx[a]]
        done = np.abs(new - pr).sum() < 1e-14
        pr = new
        if done:
            break
    got = {r.airport: r.pagerank for r in N.flight_airport_pagerank(spark, data_dir).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node in nodes:
        assert abs(got[node] - pr[idx[node]]) < 1e-9


def test_components_law(spark, odd_dir):
    comp = {r.airport: r.component for r in N.flight_route_components(spark, odd_dir).collect()}
    f = table(spark, odd_dir, N.FLIGHTS).where("DEST IS NOT NULL").select("ORIGIN", "DEST").distinct().collect()
    assert all(comp[r.ORIGIN] == comp[r.DEST] for r in f)


def test_components_of_a_long_path_take_few_rounds(spark, monkeypatch):
    tables, cut = [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: tables.append(cut(df)) or tables[-1])
    edges = [(i, i + 1) for i in range(120) if i != 70] + [(200 + i, 205) for i in range(50)] + [(300, 300)]
    found = graph.connected_components(spark.createDataFrame([(i,) for i in range(301)], "node int"),
                                       spark.createDataFrame(edges, "src int, dst int"))
    want = {i: 0 if i <= 70 else 71 if i <= 120 else 200 if 200 <= i < 250 else i for i in range(301)}
    assert {r.node: r.component for r in found.collect()} == want
    assert len(tables) < 40
    assert sum(t.count() for t in tables if t.columns == ["src", "dst"]) < 3 * len(edges)
