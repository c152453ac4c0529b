"""Table histories as of any instant, and clusters of associated customers."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from txnsentry import jobs
from txnsentry.operators import associations
from txnsentry.operators.gold import gold_merchant_risk
from txnsentry.plans import versions


def test_history_gives_back_every_refresh(spark, tmp_path):
    schema = "k string, a int, b double"
    tables = [[("x", 1, None), ("y", 1, 2.0)], [("x", 1, None), ("y", 1, 3.0), ("z", None, None)], [("x", 1, None), ("z", None, None)],
              [("x", 1, None), ("y", 1, 3.0)], []]
    path = str(tmp_path / "history")
    days = [dt.datetime(2026, 1, 5) + dt.timedelta(days=7 * i) for i in range(len(tables))]
    for i, (day, rows) in enumerate(zip(days, tables, strict=True)):
        for again in (False, True):
            if i or not again:
                versions.extend_history(spark, path, spark.createDataFrame(rows, schema), "k", day, first=i == 0)
    history = versions.read_history(spark, path, "k")
    assert history.columns == ["k", "valid_from", "valid_to", "a", "b"]
    for day, rows in zip(days, tables, strict=True):
        for at in (day, day + dt.timedelta(days=6)):
            assert sorted(map(tuple, versions.as_it_stood(history, at).collect())) == rows
    assert sorted((r.k, days.index(r.valid_from), r.valid_to and days.index(r.valid_to)) for r in history.collect()) == [
        ("x", 0, 4), ("y", 0, 1), ("y", 1, 2), ("y", 3, 4), ("z", 1, 3)]


def test_merchant_risk_as_it_stood_equals_that_refresh(spark, sf0001):
    history = jobs.merchant_risk_history(spark, sf0001, jobs.RISK_REFRESHES[2:5]).cache()
    s = jobs.silver_tables(spark, sf0001)
    for at in jobs.RISK_REFRESHES[2:5]:
        expected = gold_merchant_risk(s.transaction.where(f"txn_timestamp < '{at}'"), s.merchant)
        assert sorted(map(repr, versions.as_it_stood(history, at).collect())) == sorted(map(repr, expected.collect()))


def test_clusters_are_the_closure_of_associated_pairs(spark, sf0001):
    s = jobs.silver_tables(spark, sf0001)
    links = defaultdict(set)
    for r in associations.associated_customers(s.customer).collect():
        links[r.customer_id_1].add(r.customer_id_2)
        links[r.customer_id_2].add(r.customer_id_1)
    sent = defaultdict(lambda: [0, 0, 0])
    for r in s.transaction.select("from_customer_id", "is_flagged", "amount").collect():
        for i, value in enumerate((1, int(r.is_flagged), r.amount)):
            sent[r.from_customer_id][i] += value
    expected, left = set(), set(links)
    while left:
        members, new = set(), {min(left)}
        while new:
            members |= new
            new = set().union(*(links[m] for m in new)) - members
        left -= members
        totals = [sum(sent[m][i] for m in members) for i in range(3)]
        expected.add((min(members), tuple(sorted(members)), len(members), *totals))
    found = [(r[0], tuple(r[1]), *r[2:]) for r in jobs.customer_clusters(spark, sf0001).collect()]
    assert len(found) == len(expected) and set(found) == expected
