"""Cases worked out by hand: strict JSON, first copies across batches, rings, reloads, long chains."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from builders import account, customer, frames, merchant, ts, txn
from pyspark.sql import functions as F

from txnsentry.functions.json_text import json_object
from txnsentry.operators import quality
from txnsentry.operators.components import connected_components
from txnsentry.operators.feed import parse_feed
from txnsentry.sources import responses
from txnsentry.sources.schemas import TXN_FEED


@pytest.mark.parametrize("text,good", [
    ('{"a": 1}', True), ('\n {"a": 1}\n', True), ("{'a': 1}", False), ('{"a": 1} {"a": 2}', False), ('{"a": 1}, {"a": 2}', False),
    ('{"a": 1', False), ("[1]", False), ("null", False), ("", False), (None, False), ('{"a": 1} x', False)])
def test_json_object_is_strict(spark, text, good):
    row = spark.createDataFrame([(text,)], "t string").select(json_object(F.col("t"), "a: string").alias("o")).first()
    assert (row.o is not None) == good


def test_replies_without_choices_and_large_numbers(spark):
    body = json.dumps({"choices": []})
    assert not responses.parse_envelopes(spark.createDataFrame([(1, body)], "response_id long, body string")).first().ok
    graph = '{"results": [{"columns": ["n", "s", "l", "z"], "data": [{"row": [12345678.9, "x", ["a", "b"], null]}]}], "errors": []}'
    rows = responses.flatten_graph_results(spark.createDataFrame([(1, graph)], "response_id long, body string")).collect()
    assert {r.column_name: r.value for r in rows} == {"n": "12345678.9", "s": "x", "l": '["a","b"]', "z": None}


def message(offset: int, minute: int, amount: float, time: str = "2026-09-30T10:00:00Z") -> tuple:
    """A made-up feed message for one transaction."""
    payload = {"txn_id": "t1", "from_account_id": "a1", "amount": amount, "txn_timestamp": time}
    return (0, offset, dt.datetime(2026, 9, 30, 10, minute), "t1", json.dumps(payload))


def test_a_time_needs_its_date(spark):
    feed = spark.createDataFrame([message(0, 1, 5.0, "10:15"), message(1, 2, 5.0)], TXN_FEED)
    assert [r.reject_reason for r in parse_feed(feed).orderBy("msg_offset").collect()] == ["bad_field", None]


def test_a_later_copy_does_not_replace_a_dropped_first_one(spark, tmp_path):
    from txnsentry.streaming.ingest import FeedIngestor

    accounts = spark.createDataFrame([("a1", "c1", "Ann", "GBR", "current")],
                                     "account_id string, customer_id string, customer_name string, customer_country string, account_type string")
    merchants = spark.createDataFrame([], "merchant_id string, name string, category string, country string, city string, risk_tier string")
    ingest = FeedIngestor(accounts, merchants, str(tmp_path), 3600)
    ingest(spark.createDataFrame([message(0, 1, -5.0)], TXN_FEED), 0)
    ingest(spark.createDataFrame([message(1, 5, 5.0)], TXN_FEED), 1)
    assert spark.read.parquet(str(tmp_path / "stream_transactions")).count() == 0
    assert "payload" in spark.read.parquet(str(tmp_path / "bronze_txn_feed")).columns


def test_long_chain_is_one_component(spark):
    chain = [*range(1, 201), 0]
    edges = spark.createDataFrame(list(zip(chain, chain[1:], strict=False)) + [(500, 500), (7, None)], "a int, b int")
    assert {r.component for r in connected_components(edges).collect()} == {0}
    assert connected_components(edges).count() == 201


def test_source_summary_counts(spark):
    one = spark.range(1)
    flags = spark.createDataFrame([(True,), (False,), (None,), (True,)], "is_flagged boolean")
    row = quality.source_summary({"dim_customer": spark.range(3), "dim_merchant": one, "dim_account": spark.range(2), "fact_transaction": flags}).first()
    assert tuple(row) == (3, 1, 2, 4, 2)


def test_every_declared_constraint_is_checked(spark):
    from txnsentry.operators.quality import check_constraints

    long_name = "n" * 201
    customers = [customer("c1"), customer("c1", email="c2@mail.example", phone="0" * 21), customer(None, email="c2@mail.example", name=None)]
    merchants = [merchant("m1"), merchant(None, name=long_name, tier="Low")]
    accounts = [account("a1", "c1", status="frozen"), account("a2", "c9")]
    txns = [txn("t1", "a1", 5, ts(1), merchant_id="m1"), txn("t1", "a9", 0, ts(1), to="a8"), txn(None, "a1", None, None, merchant_id="m9")]
    tables = dict(zip(("dim_customer", "dim_merchant", "dim_account", "fact_transaction"), frames(spark, customers, merchants, accounts, txns), strict=True))
    rows = check_constraints(tables).collect()
    found = {(r.table_name, r.rule, r.column_name): r.violations for r in rows}
    assert len(found) == len(rows)
    optional = {"phone", "city", "closed_at", "to_account_id", "flag_reason"}
    not_null = {(t, c) for t, df in tables.items() for c in df.columns if c not in optional} - {("fact_transaction", "merchant_id")}
    assert {(t, c) for t, rule, c in found if rule == "not_null"} == not_null
    assert {k: n for k, n in found.items() if n} == {
        ("dim_customer", "not_null", "customer_id"): 1, ("dim_customer", "not_null", "name"): 1, ("dim_customer", "primary_key", "customer_id"): 3,
        ("dim_customer", "unique", "email"): 2, ("dim_customer", "length", "phone"): 1,
        ("dim_merchant", "not_null", "merchant_id"): 1, ("dim_merchant", "primary_key", "merchant_id"): 1, ("dim_merchant", "length", "name"): 1,
        ("dim_merchant", "enum", "risk_tier"): 1, ("dim_account", "enum", "status"): 1, ("dim_account", "foreign_key", "customer_id"): 1,
        ("fact_transaction", "not_null", "txn_id"): 1, ("fact_transaction", "not_null", "amount"): 1, ("fact_transaction", "not_null", "txn_timestamp"): 1,
        ("fact_transaction", "primary_key", "txn_id"): 3, ("fact_transaction", "positive", "amount"): 1,
        ("fact_transaction", "foreign_key", "from_account_id"): 1, ("fact_transaction", "foreign_key", "to_account_id"): 1,
        ("fact_transaction", "foreign_key", "merchant_id"): 1}
