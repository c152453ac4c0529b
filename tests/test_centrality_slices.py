"""Betweenness in slices of sources: the same sums, and no tables left from the searches."""

from __future__ import annotations

import glob
import os

from builders import accounts_of, edges
from txnsentry.jobs import silver_tables
from txnsentry.operators.graph import numbered
from txnsentry.operators.paths import neighbourhood_sizes
from txnsentry.session import checkpoint_root


def stored(spark) -> int:
    return len(glob.glob(os.path.join(checkpoint_root(spark), "stage-*")))


def test_numbers_have_no_gaps(spark):
    ids = accounts_of(spark, [f"made-up-{i % 40}" for i in range(90)]).repartition(5)
    assert sorted(r.n for r in numbered(ids).collect()) == list(range(40))


def test_neighbourhoods_move_lists_of_numbers(spark):
    star = edges(spark, [("hub", x) for x in "abc"] + [("c", "d")])
    sizes = neighbourhood_sizes(accounts_of(spark, ["hub", *"abcd"]), star, checkpoint=False)
    assert "collect_list" in sizes._jdf.queryExecution().optimizedPlan().toString()
    assert {r.cluster_size for r in sizes.collect()} == {4}


def test_neighbourhoods_are_the_same_with_long_lists_opened(spark):
    pairs = [("hub", f"made-up-{i}") for i in range(12)] + [(f"made-up-{i}", f"made-up-{i + 1}") for i in range(5)] + [("far", "made-up-11")]
    accounts, links = accounts_of(spark, sorted({a for pair in pairs for a in pair})), edges(spark, pairs)
    joined, opened, mixed = ({r.account_id: r.cluster_size for r in neighbourhood_sizes(accounts, links, longest=n).collect()} for n in (1000, 0, 20))
    assert joined == opened == mixed and joined["hub"] == 14 and joined["far"] == 13


def test_unread_lookups_are_left_out(spark, sf0001):
    txn = silver_tables(spark, sf0001).transaction
    plan = txn.select("from_account_id", "amount")._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftOuter" not in plan and "LeftOuter" in txn._jdf.queryExecution().optimizedPlan().toString()
