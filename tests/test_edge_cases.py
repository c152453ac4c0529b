"""Hand-computed cases for the cleaning, feature and graph rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import account, accounts_of, customer, edges, frames, merchant, ts, txn
from txnsentry.operators import paths
from txnsentry.operators.detectors import velocity_spikes
from txnsentry.operators.gold import build_gold_tables
from txnsentry.operators.graph import build_graph
from txnsentry.operators.silver import build_silver_tables, enrich_transactions, numbered_copies, silver_rejects


def silver(spark, **kw):
    return build_silver_tables(*frames(spark, **kw))


def test_email_shapes(spark):
    cs = [customer("c1", "a@b.c"), customer("c2", "a b@c d.e"), customer("c3", "a@b"), customer("c4", "a@@b.c"),
          customer("c5", None, name="x")]
    cs[4] = ("c5", "x", None, None, "GBR", Decimal("1.00"), cs[0][6], cs[0][7])
    kept = {r.customer_id for r in silver(spark, customers=cs).customer.collect()}
    assert kept == {"c1", "c2"}


def test_newest_invalid_row_removes_customer_and_dependents(spark):
    cs = [customer("old", "dup@x.example", created=ts(1)), customer("new", "dup@x.example", name=None, created=ts(2)),
          customer("ok", "ok@x.example")]
    accts = [account("a-old", "old"), account("a-ok", "ok")]
    txns = [txn("t1", "a-old", 10, ts(3)), txn("t2", "a-ok", 10, ts(3))]
    s = silver(spark, customers=cs, accounts=accts, txns=txns)
    assert {r.customer_id for r in s.customer.collect()} == {"ok"}
    assert {r.account_id for r in s.account.collect()} == {"a-ok"}
    assert {r.txn_id for r in s.transaction.collect()} == {"t2"}


def test_score_clamp(spark):
    cs = [customer(f"c{i}", score=v) for i, v in enumerate([Decimal("-1"), Decimal("50"), Decimal("101"), None])]
    got = {r.customer_id: r.risk_score for r in silver(spark, customers=cs).customer.collect()}
    assert got == {"c0": 0.0, "c1": 50.0, "c2": 100.0, "c3": None}


def test_status_repair_and_invalid_status(spark):
    accts = [account("a1", "c1", status=" CLOSED "), account("a2", "c1", status="frozen"),
             account("a3", "c1", status="Closed", closed=ts(5))]
    got = {r.account_id: r.status for r in silver(spark, customers=[customer("c1")], accounts=accts).account.collect()}
    assert got == {"a1": "active", "a3": "closed"}


def test_payment_to_superseded_merchant_keeps_id(spark):
    ms = [merchant("m-old", name="Same", created=ts(1)), merchant("m-new", name="Same", created=ts(2))]
    s = silver(spark, customers=[customer("c1")], merchants=ms, accounts=[account("a1", "c1")],
               txns=[txn("t1", "a1", 10, ts(3), merchant_id="m-old")])
    row = s.transaction.collect()[0]
    assert row.merchant_id == "m-old" and row.merchant_name is None and row.is_international is False
    g = build_gold_tables(s.transaction, s.customer, s.account, s.merchant)
    assert g.merchant_risk.count() == 0
    assert g.customer_features.collect()[0].unique_merchants_total == 1


def test_domestic_merchant_wins_over_foreign_receiver(spark):
    cs = [customer("c1", country="GBR"), customer("c2", country="FRA")]
    s = silver(spark, customers=cs, merchants=[merchant("m1", country="gbr ")],
               accounts=[account("a1", "c1"), account("a2", "c2")],
               txns=[txn("t1", "a1", 10, ts(3), to="a2", merchant_id="m1")])
    assert s.transaction.collect()[0].is_international is False


def test_amount_buckets(spark):
    amounts = ["49.99", "50", "500", "5000", "9999.99", "10000"]
    txns = [txn(f"t{i}", "a1", a, ts(3)) for i, a in enumerate(amounts)]
    s = silver(spark, customers=[customer("c1")], accounts=[account("a1", "c1")], txns=txns)
    got = {r.txn_id: r.amount_bucket for r in s.transaction.collect()}
    assert [got[f"t{i}"] for i in range(6)] == ["micro", "small", "medium", "large", "large", "xlarge"]


def test_lookback_starts_at_midnight(spark):
    txns = [txn("t1", "a1", 10, ts(9)), txn("t2", "a1", 10, ts(9, 0, 0, 1)), txn("t3", "a1", 10, ts(11))]
    s = silver(spark, customers=[customer("c1")], accounts=[account("a1", "c1")], txns=txns)
    g = build_gold_tables(s.transaction, s.customer, s.account, s.merchant, as_of="2026-01-10 18:00:00")
    row = g.customer_features.collect()[0]
    assert row.txn_count_24h == 2
    assert row.stddev_amount == 0.0


def test_night_share_span_and_velocity(spark):
    txns = [txn(f"t{h}", "a1", 10, ts(3, h)) for h in (5, 6, 21, 22)]
    txns += [txn("u1", "a2", 7, ts(3, 23, 59)), txn("u2", "a2", 7, ts(4, 0, 1))]
    txns += [txn("v1", "a3", 5, ts(3))]
    s = silver(spark, customers=[customer("c1")], accounts=[account(a, "c1") for a in ("a1", "a2", "a3")], txns=txns)
    g = build_gold_tables(s.transaction, s.customer, s.account, s.merchant, as_of="2026-01-10")
    rows = {r.account_id: r for r in g.account_features.collect()}
    assert rows["a1"].night_txn_pct == 50.0
    assert rows["a1"].active_span_days == 0 and rows["a1"].balance_velocity == Decimal("40.00")
    assert rows["a2"].active_span_days == 1 and rows["a2"].balance_velocity == Decimal("14.00")
    c = g.customer_features.collect()[0]
    assert c.total_txn_count == 7
    single = build_gold_tables(s.transaction.filter(F.col("txn_id") == "v1"), s.customer, s.account, s.merchant)
    assert single.customer_features.collect()[0].stddev_amount is None


def test_transfer_to_non_sender_is_dropped_from_graph(spark):
    cs = [customer("c1"), customer("c2")]
    s = silver(spark, customers=cs, accounts=[account("a1", "c1"), account("a2", "c2")],
               txns=[txn("t1", "a1", 10, ts(3), to="a2")])
    g = build_gold_tables(s.transaction, s.customer, s.account, s.merchant)
    assert g.transaction_pairs.count() == 1
    graph = build_graph(g.customer_features, g.account_features, g.transaction_pairs, g.merchant_risk)
    assert graph.transfers.count() == 0


def test_ring_queries_on_two_triangles(spark):
    e = edges(spark, [("1", "2"), ("2", "3"), ("3", "1"), ("4", "6"), ("6", "5"), ("5", "4")])
    assert paths.rings_3(e, limit=None).count() == 1
    assert paths.cycles(e).count() == 2
    assert paths.ring_rotations(e, limit=None).count() == 6


def test_neighbourhood_sizes_count_self_only_on_closed_trails(spark):
    cases = {
        "edge": ([("a", "b")], 1),
        "pair": ([("a", "b"), ("b", "a")], 2),
        "triangle": ([("a", "b"), ("b", "c"), ("c", "a")], 3),
    }
    for name, (pairs, expected) in cases.items():
        e = edges(spark, pairs)
        nodes = accounts_of(spark, sorted({x for p in pairs for x in p}))
        sizes = {r.account_id: r.cluster_size for r in paths.neighbourhood_sizes(nodes, e, checkpoint=False).collect()}
        assert sizes["a"] == expected, name
    iso = paths.neighbourhood_sizes(accounts_of(spark, ["z"]), edges(spark, [("a", "b")]), checkpoint=False)
    assert iso.collect()[0].cluster_size == 0


def test_velocity_window_slides_across_clock_hours(spark):
    ten = [txn(f"a{i}", "a1", 10, ts(3, 10, 5 * i)) for i in range(10)]
    straddle = [txn(f"b{i}", "a2", 10, ts(3, 10, 30) + dt.timedelta(minutes=5 * i)) for i in range(11)]
    s = silver(spark, customers=[customer("c1")], accounts=[account("a1", "c1"), account("a2", "c1")],
               txns=ten + straddle)
    alerts = {r.from_account_id: r for r in velocity_spikes(s.transaction).collect()}
    assert set(alerts) == {"a2"}
    assert alerts["a2"].max_window_count == 11 and alerts["a2"].first_alert_at == ts(3, 11, 20).replace(tzinfo=None)


def test_reject_counts_add_up(spark):
    cs = [customer("c1", created=ts(5)), customer("c2", "c1@mail.example", created=ts(2)), customer("c3", "bad")]
    txns = [txn("t1", "a1", 10, ts(3)), txn("t1", "a1", 10, ts(3)), txn("t2", "a1", -5, ts(3)),
            txn("t3", "zz", 5, ts(3))]
    src = frames(spark, customers=cs, accounts=[account("a1", "c1"), account("a2", "c9")], txns=txns)
    s = build_silver_tables(*src)
    rejects = silver_rejects(*src).collect()
    by_table = {}
    for r in rejects:
        by_table.setdefault(r.source_table, []).append(r.reason)
    assert sorted(by_table["dim_customer"]) == ["invalid_email", "superseded"]
    assert sorted(by_table["fact_transaction"]) == ["duplicate_id", "non_positive_amount", "unknown_sender"]
    assert s.transaction.count() + len(by_table["fact_transaction"]) == 4


def test_numbered_copies_in_several_parts(spark):
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 3)], "id string, n bigint")
    got = sorted((r.id, r.copy) for r in numbered_copies(df, "n", "copy", part=3).collect())
    assert got == [("a", i) for i in range(1, 8)] + [("b", 1)] + [("c", i) for i in range(1, 4)]


def test_only_transfers_are_joined_to_look_up_a_receiver(spark):
    base = spark.createDataFrame(
        [("t1", "a", "b", None), ("t2", "a", None, "m"), ("t3", "a", "b", "m"), ("t4", "a", "gone", None), ("t5", "a", None, None)],
        "txn_id string, from_account_id string, to_account_id string, merchant_id string").selectExpr(
        "*", "CAST(5 AS DECIMAL(15,2)) AS amount", "TIMESTAMP '2026-08-01 10:00:00' AS txn_timestamp")
    accounts = spark.createDataFrame([("a", "c1", "Ann", "GB", "savings"), ("b", "c2", "Bo", "FR", "savings")],
                                     "account_id string, customer_id string, customer_name string, customer_country string, account_type string")
    merchants = spark.createDataFrame([("m", "Shop", "food", "DE", "low")],
                                      "merchant_id string, name string, category string, country string, risk_tier string")
    out = enrich_transactions(base, accounts, merchants)
    assert {r.txn_id: (r.to_country, r.merchant_country, r.is_international) for r in out.collect()} == {
        "t1": ("FR", None, True), "t2": (None, "DE", True), "t3": ("FR", "DE", True), "t4": (None, None, False), "t5": (None, None, False)}
    assert "Filter isnotnull(to_account_id" in out._jdf.queryExecution().analyzed().toString()
