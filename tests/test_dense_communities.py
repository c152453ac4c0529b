"""Dense communities: planted groups are told apart, and odd inputs have defined results."""

from __future__ import annotations

from itertools import combinations

from builders import accounts_of, edges

from txnsentry.operators import dense
from txnsentry.operators.dense import dense_communities


def found(spark, ids, pairs):
    rows = dense_communities(accounts_of(spark, ids), edges(spark, pairs)).collect()
    assert len(rows) == len(set(ids))
    groups = {}
    for r in rows:
        groups.setdefault(r.community_id, set()).add(r.account_id)
    assert all(r.community_size == len(groups[r.community_id]) for r in rows)
    assert all(name == min(members) for name, members in groups.items())
    return sorted(map(sorted, groups.values()))


def test_groups_joined_by_few_transfers_are_told_apart(spark):
    groups = [[f"{g}{i}" for i in range(7)] for g in "abcd"]
    inside = [pair for g in groups for pair in combinations(g, 2)]
    bridges = [(groups[i][0], groups[(i + 1) % 4][3]) for i in range(4)]
    extra = [("a1", "a1"), ("a2", "a1"), ("a3", "gone"), ("gone", "b3")]  # a self pair, both directions, and an unknown account
    ids = [a for g in groups for a in g]
    assert found(spark, [*ids, "lone", "lone"], inside + bridges + extra) == [*groups, ["lone"]]


def test_without_pairs_every_account_is_alone(spark):
    assert found(spark, ["x", "y"], [("x", "x")]) == [["x"], ["y"]]


def test_rounds_move_numbers_instead_of_ids(spark, monkeypatch):
    seen, search = [], dense.modular_groups
    monkeypatch.setattr(dense, "modular_groups", lambda links: seen.append(dict(links.dtypes)) or search(links))
    assert found(spark, ["x", "y", "z"], [("y", "x")]) == [["x", "y"], ["z"]]
    assert seen == [{"node": "int", "other": "int", "weight": "double"}]
