"""Graph operators against brute force on small random graphs."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from oracle import assert_same_rows
from sparkworks.operators import graph
from sparkworks.plans import social


def _random_edges(seed=7, n=40, m=160):
    rnd = random.Random(seed)
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]
    # A hub that many vertices point to, and repeated and self-loop edges.
    edges += [(v, 0) for v in range(1, n, 2)] + [(3, 3), (5, 6), (5, 6)]
    return edges


def _und(edges):
    return {(min(a, b), max(a, b)) for a, b in edges if a != b}


def test_triangles_match_brute_force(spark):
    edges = _random_edges()
    df = spark.createDataFrame(edges, "src_id long, dst_id long")
    got = sorted(tuple(r) for r in graph.triangles(graph.undirected_edges(df)).collect())
    und = _und(edges)
    nodes = sorted({v for e in und for v in e})
    want = sorted(t for t in itertools.combinations(nodes, 3)
                  if (t[0], t[1]) in und and (t[0], t[2]) in und and (t[1], t[2]) in und)
    assert got == want


def test_common_neighbours_match_brute_force(spark):
    edges = _random_edges(3)
    df = spark.createDataFrame(edges, "src_id long, dst_id long")
    got = {(r["a"], r["b"]): r["common"] for r in graph.common_neighbours(graph.undirected_edges(df)).collect()}
    und = _und(edges)
    adj = {}
    for a, b in und:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    assert got == {(a, b): sorted(adj[a] & adj[b]) for a, b in und}


def _many_hubs(seed=2, users=150, hubs=25):
    """Users in small circles, each of whom also follows some of many hubs."""
    rnd = random.Random(seed)
    edges = [(u, users + h) for u in range(users) for h in rnd.sample(range(hubs), rnd.randrange(1, 7))]
    return edges + [(u, u // 8 * 8 + k) for u in range(users) for k in range(8) if rnd.random() < 0.4 and u % 3]


@pytest.mark.parametrize("hub_degree,edges", [(None, _random_edges(11)), (2, _random_edges(11)), (5, _random_edges(11)),
                                              (1000, _random_edges(11)), (15, _many_hubs()), (4, _many_hubs(3))])
def test_friend_suggestions_match_brute_force(spark, hub_degree, edges):
    df = spark.createDataFrame(edges, "src_id long, dst_id long")
    got = {(r["user_id"], r["rank"]): (r["candidate"], r["mutual"])
           for r in graph.friend_suggestions(graph.undirected_edges(df), 3, hub_degree).collect()}
    und = _und(edges)
    adj = {}
    for a, b in und:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    want = {}
    for u in adj:
        cands = [(len(adj[u] & adj[v]), v) for v in adj if v != u and v not in adj[u] and adj[u] & adj[v]]
        for rank, (m, v) in enumerate(sorted(cands, key=lambda x: (-x[0], x[1]))[:3], start=1):
            want[(u, rank)] = (v, m)
    assert got == want


def test_friend_suggestions_pair_users_once(spark, monkeypatch):
    stored, write = {}, graph.written
    monkeypatch.setattr(graph, "written", lambda frame, name: stored.setdefault(name, write(frame, name)))
    und = graph.undirected_edges(spark.createDataFrame(_many_hubs(), "src_id long, dst_id long"))
    found = graph.friend_suggestions(und, 3, 15)
    pairs = [(r.u, r.v) for r in stored["candidates"].collect()]
    assert pairs and len(set(pairs)) == len(pairs) and all(u < v for u, v in pairs)
    # Later steps start from the stored pairs and don't count them again.
    assert "count(1) AS _ml" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_friend_suggestions_without_friendships(spark):
    follows = spark.createDataFrame([(1, 1), (None, 2), (3, None)], "src_id long, dst_id long")
    assert graph.friend_suggestions(graph.undirected_edges(follows), 3).collect() == []


def test_pagerank_matches_power_iteration(spark):
    edges = sorted({(a, b) for a, b in _random_edges(5) if a != b})
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["v"]: r["r"] for r in graph.pagerank(df, tol=1e-9, max_iter=500).collect()}
    nodes = sorted({v for e in edges for v in e})
    idx = {v: i for i, v in enumerate(nodes)}
    out = {}
    for a, _ in edges:
        out[a] = out.get(a, 0) + 1
    r = np.ones(len(nodes))
    for _ in range(500):
        s = np.zeros(len(nodes))
        for a, b in edges:
            s[idx[b]] += r[idx[a]] / out[a]
        r = 0.15 + 0.85 * s
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-6


def test_friend_groups_reach_along_long_chains(spark, odd):
    rows = social.friend_groups(spark, odd).collect()
    follows = spark.read.parquet(f"{odd}/follows.parquet").select("src_id", "dst_id").collect()
    group = {r.user_id: r.user_id for r in rows}
    changed = True
    while changed:
        changed = False
        for a, b in follows:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    assert {r.user_id: r.group_id for r in rows} == group
    sizes = Counter(group.values())
    assert all(r.size == sizes[r.group_id] for r in rows)


def test_hub_share_of_suggestions_on_repeated_rows(spark, odd):
    assert_same_rows(social.recommend_friends_at_scale(spark, odd), social.RECOMMEND_FRIENDS_AT_SCALE_SQL, odd)


def test_hops_along_a_long_chain_and_into_no_other_part(spark):
    edges = [(i, i + 1) for i in range(12)] + [(3, 7), (7, 3), (50, 51), (4, 4)]
    und = graph.undirected_edges(spark.createDataFrame(edges, "src_id long, dst_id long"))
    got = {r["v"]: r["hops"] for r in graph.hops_from(und, spark.createDataFrame([(0,)], "v long")).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 4, 8: 5, 9: 6, 10: 7, 11: 8, 12: 9}
    assert graph.hops_from(und, spark.createDataFrame([], "v long")).isEmpty()


def test_pagerank_with_destinations_in_several_lists(spark, monkeypatch):
    from sparkworks.operators import graph
    monkeypatch.setattr(graph, "LIST", 3)
    edges = {(0, v) for v in range(1, 12)} | {(v, (v * 5) % 12) for v in range(1, 12)} - {(v, v) for v in range(12)}
    out, ranks = {s: sum(a == s for a, _ in edges) for s, _ in edges}, dict.fromkeys(range(12), 1.0)
    for _ in range(200):
        ranks = {v: 0.15 + 0.85 * sum(ranks[a] / out[a] for a, b in edges if b == v) for v in ranks}
    got = {r["v"]: r["r"] for r in graph.pagerank(spark.createDataFrame(sorted(edges), "src long, dst long"), tol=1e-6).collect()}
    assert got.keys() == ranks.keys() and all(abs(got[v] - ranks[v]) < 1e-4 for v in ranks)


def test_products_of_friends_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(social, "PAIRS_A_TASK", 20)
    edges = [(0, u) for u in range(1, 40)] + [(u, u + 1) for u in range(1, 40)]     # user 0 knows nearly everybody
    friends = edges + [(b, a) for a, b in edges]
    owned = [(u, p) for u in range(35) for p in range(9) if (u * p) % 4 == 0]
    want = Counter((user, p) for friend, user in friends for buyer, p in owned if buyer == friend)
    got = social._bought_by_friends(spark.createDataFrame(friends, "friend long, user_id long"),
                                    spark.createDataFrame(owned, "user_id long, product_id long"))
    assert {(r["user_id"], r["product_id"]): r["friends"] for r in got.collect()} == want
    assert got.rdd.getNumPartitions() >= sum(want.values()) / 20
