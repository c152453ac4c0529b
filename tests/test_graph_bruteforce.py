"""Graph operators against brute force on random small graphs (with self-loops and reciprocal pairs)."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict, deque

import pytest

from builders import accounts_of, edges
from txnsentry.operators import components, paths

SEEDS = (3, 11)


def random_graph(seed: int, n: int = 10, m: int = 26):
    rng = random.Random(seed)
    nodes = [f"n{i:02d}" for i in range(n)]
    pairs = set()
    while len(pairs) < m:
        a, b = rng.choice(nodes), rng.choice(nodes)
        if a == b and rng.random() > 0.2:
            continue
        pairs.add((a, b))
    return nodes + ["iso"], sorted(pairs)


def brute_cycles(pairs, lo=3, hi=5):
    succ = defaultdict(set)
    for a, b in pairs:
        if a != b:
            succ[a].add(b)
    found = set()

    def walk(path):
        if len(path) >= lo and path[0] in succ[path[-1]]:
            found.add(tuple(path))
        if len(path) == hi:
            return
        for nxt in succ[path[-1]]:
            if nxt > path[0] and nxt not in path:
                walk(path + [nxt])

    for start in list(succ):
        walk([start])
    return found


def brute_sizes(nodes, pairs, hops=3):
    inc = defaultdict(list)
    for i, (a, b) in enumerate(pairs):
        inc[a].append((i, b))
        if a != b:
            inc[b].append((i, a))
    sizes = {}
    for v in nodes:
        reach = set()
        stack = [(v, frozenset(), 0)]
        while stack:
            node, used, d = stack.pop()
            if d == hops:
                continue
            for i, other in inc[node]:
                if i not in used:
                    reach.add(other)
                    stack.append((other, used | {i}, d + 1))
        sizes[v] = len(reach)
    return sizes


def brute_betweenness(nodes, pairs):
    succ = defaultdict(set)
    for a, b in pairs:
        if a != b:
            succ[a].add(b)

    def bfs(s):
        dist, sigma = {s: 0}, defaultdict(float)
        sigma[s] = 1.0
        q = deque([s])
        while q:
            u = q.popleft()
            for w in succ[u]:
                if w not in dist:
                    dist[w] = dist[u] + 1
                    q.append(w)
                if dist[w] == dist[u] + 1:
                    sigma[w] += sigma[u]
        return dist, sigma

    info = {s: bfs(s) for s in nodes}
    bc = dict.fromkeys(nodes, 0.0)
    for s, t in itertools.permutations(nodes, 2):
        ds, ss = info[s]
        if t not in ds:
            continue
        for v in nodes:
            if v in (s, t) or v not in ds:
                continue
            dv, sv = info[v]
            if t in dv and ds[v] + dv[t] == ds[t]:
                bc[v] += ss[v] * sv[t] / ss[t]
    return bc


def components_of(nodes, pairs):
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


@pytest.fixture(scope="module", params=SEEDS)
def graph(request, spark):
    nodes, pairs = random_graph(request.param)
    return nodes, pairs, edges(spark, pairs), accounts_of(spark, nodes)


def test_cycles_match_brute_force(graph):
    _, pairs, e, _ = graph
    got = {tuple(r.accounts) for r in paths.cycles(e, 3, 5).collect()}
    assert got == brute_cycles(pairs)


def test_cycles_from_two_to_six_accounts(graph):
    _, pairs, e, _ = graph
    got = {tuple(r.accounts) for r in paths.cycles(e, 2, 6).collect()}
    assert got == brute_cycles(pairs, 2, 6)


def test_cycle_through_a_hub_starts_at_its_smallest_account(spark):
    """A hub with 4,000 neighbours on either side has two cycles; paths through it alone would number 16 million."""
    spokes = [(f"in{i}", "hub") for i in range(4000)] + [("hub", f"out{i}") for i in range(4000)]
    e = edges(spark, spokes + [("out1", "in2"), ("out3", "a"), ("a", "in4")])
    got = {tuple(r.accounts): (r.total_amount, r.txn_count) for r in paths.cycles(e, 3, 5).collect()}
    assert got == {("hub", "out1", "in2"): (30.0, 3), ("a", "in4", "hub", "out3"): (40.0, 4)}


def test_rings_match_ascending_cycles(graph):
    _, pairs, e, _ = graph
    cyc = brute_cycles(pairs, 3, 4)
    asc3 = {c for c in cyc if len(c) == 3 and list(c) == sorted(c)}
    asc4 = {c for c in cyc if len(c) == 4 and list(c) == sorted(c)}
    assert {(r.node_1, r.node_2, r.node_3) for r in paths.rings_3(e, limit=None).collect()} == asc3
    got4 = {(r.node_1, r.node_2, r.node_3, r.node_4) for r in paths.rings_4(e, limit=None).collect()}
    assert got4 == asc4


def test_ring_rotations_match_walks(graph):
    _, pairs, e, _ = graph
    es = set(pairs)
    expected = set()
    for (a, b), (b2, c), (c2, a2) in itertools.product(pairs, repeat=3):
        if b == b2 and c == c2 and a == a2 and a != b and b != c and len({(a, b), (b, c), (c, a)}) == 3:
            expected.add((a, b, c))
    assert es
    got = [(r.account_1, r.account_2, r.account_3) for r in paths.ring_rotations(e, limit=None).collect()]
    assert sorted(got) == sorted(expected)


def test_neighbourhood_sizes_match_edge_unique_trails(graph):
    nodes, pairs, e, acc = graph
    got = {r.account_id: r.cluster_size for r in paths.neighbourhood_sizes(acc, e).collect()}
    assert got == brute_sizes(nodes, pairs)


def test_communities_match_union_find(graph):
    nodes, pairs, e, acc = graph
    got = {r.account_id: (r.community_id, r.community_size) for r in components.communities(acc, e).collect()}
    assert got == components_of(nodes, pairs)
