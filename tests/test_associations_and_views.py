"""Links between customers and merchants, the transaction graph, samples and ad-hoc SQL, worked out by hand."""

from __future__ import annotations

import pytest

from builders import T0, account, customer, frames, merchant, ts, txn
from txnsentry.operators.associations import associated_customers, merchant_overlap
from txnsentry.operators.gold import gold_customer_features
from txnsentry.operators.graph import transaction_graph
from txnsentry.operators.reports import derived_sample
from txnsentry.operators.silver import build_silver_tables
from txnsentry.plans import catalog, pipeline


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def silver(spark):
    """Two owners; one transfer to an unknown account and payments to a known and an unknown merchant."""
    return build_silver_tables(*frames(
        spark, [customer("c1", "ann@one.example"), customer("c2", "bob@two.example", name="Bob", country="FRA")],
        [merchant("m1")], [account("a1", "c1"), account("a2", "c2")],
        [txn("t1", "a1", 20, ts(2, 9), to="a2"), txn("t2", "a1", 30, ts(3, 10), to="gone"),
         txn("t3", "a2", 40, ts(4, 23), merchant_id="m1"), txn("t4", "a2", 50, ts(4, 23), merchant_id="m9"),
         txn("t5", "a2", 60, ts(20, 1), merchant_id="m1"), txn("t6", "a2", -1, ts(20, 1), merchant_id="m1")]))


def test_customers_share_a_phone_or_a_domain(spark):
    people = [customer("c1", "a@x.example", phone="1"), customer("c2", "b@X.example", phone="1"),
              customer("c3", "c@y.example", phone="2"), customer("c4", "d@x.example"), customer("c5", "e@z.example")]
    df = frames(spark, people)[0]
    assert rows(associated_customers(df)) == [
        ("c1", "c2", "email_domain", "x.example"), ("c1", "c2", "phone", "1"),
        ("c1", "c4", "email_domain", "x.example"), ("c2", "c4", "email_domain", "x.example")]
    assert rows(associated_customers(df, max_group=2)) == [("c1", "c2", "phone", "1")]


def test_merchants_share_payers(spark):
    paid = [("a1", "m1"), ("a1", "m2"), ("a1", "m2"), ("a2", "m1"), ("a2", "m2"), ("a2", "m3"), ("a3", "m3"), ("a3", None)]
    df = spark.createDataFrame(paid, "from_account_id string, merchant_id string")
    assert rows(merchant_overlap(df, min_shared=2)) == [("m1", "m2", 2)]
    assert rows(merchant_overlap(df, min_shared=1, max_degree=2)) == [("m1", "m2", 1)]


def test_transaction_graph_keeps_unknown_ends(silver):
    edges = {tuple(r)[:3]: r.since for r in transaction_graph(silver.account, silver.transaction).collect()}
    assert set(edges) == {
        ("OWNS", "c1", "a1"), ("OWNS", "c2", "a2"), ("SENT", "a1", "t1"), ("SENT", "a1", "t2"), ("SENT", "a2", "t3"),
        ("SENT", "a2", "t4"), ("SENT", "a2", "t5"), ("RECEIVED_BY", "t1", "a2"), ("RECEIVED_BY", "t2", "gone"),
        ("AT_MERCHANT", "t3", "m1"), ("AT_MERCHANT", "t4", "m9"), ("AT_MERCHANT", "t5", "m1")}
    assert {name for (name, _, _), since in edges.items() if since is not None} == {"OWNS"}


def test_sample_shows_rows_of_the_table(silver):
    every = rows(derived_sample(silver.transaction, 100))
    assert [r[0] for r in every] == ["t1", "t2", "t3", "t4", "t5"]
    assert every[0][3:] == (9, 6, True, "Ann", None)
    few = rows(derived_sample(silver.transaction, 2))
    assert len(few) == 2 and set(few) <= set(every)


def test_distinct_merchants_ever_and_in_the_last_week(silver):
    features = gold_customer_features(silver.transaction, silver.customer, "2026-01-25")
    counts = features.select("customer_id", "total_txn_count", "unique_merchants_total", "unique_merchants_7d")
    assert rows(counts) == [("c1", 2, 0, 0), ("c2", 3, 2, 1)]
    assert "Expand" not in features._jdf.queryExecution().executedPlan().toString()


def test_sql_text_reads_registered_views_only(spark, silver):
    catalog.register_views(silver.as_dict())
    out = catalog.run_sql(spark, "SELECT from_country, count(*) n FROM silver_transaction GROUP BY 1;")
    assert rows(out) == [("FRA", 3), ("GBR", 2)]
    for text in ("DROP VIEW silver_transaction", "SELECT 1; SELECT 2", "", None):
        with pytest.raises(ValueError):
            catalog.run_sql(spark, text)


def test_second_export_keeps_nodes_that_are_gone(spark, tmp_path):
    root = str(tmp_path)
    people, shops = [customer("c1"), customer("c2")], [merchant("m1")]
    accounts = [account("a1", "c1"), account("a2", "c2")]
    names = ("dim_customer", "dim_merchant", "dim_account", "fact_transaction")
    first = [txn("t1", "a1", 5, T0, to="a2"), txn("t2", "a2", 5, T0, to="a1")]
    for txns in (first, [txn("t3", "a1", 7, T0, to="a2")]):
        sources = dict(zip(names, frames(spark, people, shops, accounts, txns), strict=True))
        out = pipeline.refresh_all_layers(spark, sources, root)
        counts = {r.table_name: r.row_count for r in out.where("layer = 'graph'").collect()}
    assert (counts["customer_nodes"], counts["account_nodes"], counts["transfer_edges"]) == (2, 2, 2)
    edges = spark.table("transfer_edges").select("from_account_id", "to_account_id", "total_amount")
    assert [(a, b, float(n)) for a, b, n in rows(edges)] == [("a1", "a2", 7.0), ("a2", "a1", 5.0)]
