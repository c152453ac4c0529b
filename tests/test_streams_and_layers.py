"""Streams against batch computations, restartable layers, upserts and approximate features."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from txnsentry import jobs
from txnsentry.operators.detectors import trailing_counts
from txnsentry.operators.feed import valid_messages
from txnsentry.operators.gold import approx_customer_distincts
from txnsentry.operators.upsert import merge_increment, upsert_nodes
from txnsentry.plans.pipeline import refresh_all_layers
from txnsentry.sources.schemas import TXN_FEED
from txnsentry.sources.tables import read_sources, read_table
from txnsentry.streaming import ingest, velocity

DELAY = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def feed_parts(sf001, tmp_path_factory):
    """The feed split by reception time into two files in a fresh folder."""
    table = pq.read_table(os.path.join(sf001, "txn_feed.parquet")).sort_by("received_at")
    half = table.num_rows // 2
    folder = tmp_path_factory.mktemp("feed")
    pq.write_table(table.slice(0, half), folder / "part-0.parquet")
    return folder, table.slice(half), table


def _run_ingest(spark, sf001, source, root):
    s = jobs.silver_tables(spark, sf001)
    q = ingest.stream_ingest(ingest.read_feed_stream(spark, str(source), max_files_per_trigger=1),
                             s.account, s.merchant, root)
    q.awaitTermination()
    return ingest.read_ingested(spark, root)


def test_stream_ingest_restart_loses_and_repeats_nothing(spark, sf001, feed_parts, tmp_path):
    folder, rest, whole = feed_parts
    root = str(tmp_path / "out")
    _run_ingest(spark, sf001, folder, root).count()
    pq.write_table(rest, folder / "part-1.parquet")
    out = _run_ingest(spark, sf001, folder, root).collect()

    # Expected, from the raw messages with Python's json module: valid, first received per id,
    # positive amount, sender among silver accounts.
    senders = {r.account_id for r in jobs.silver_tables(spark, sf001).account.select("account_id").collect()}
    first = {}
    for m in whole.to_pylist():
        try:
            p = json.loads(m["payload"]) if m["payload"] else None
        except ValueError:
            p = None
        if not isinstance(p, dict) or any(p.get(k) in (None, "") for k in ("txn_id", "from_account_id",
                                                                             "amount", "txn_timestamp")):
            continue
        try:
            amount = float(p["amount"])
        except (TypeError, ValueError):
            continue
        key = (m["received_at"], m["msg_partition"], m["msg_offset"])
        if p["txn_id"] not in first or key < first[p["txn_id"]][0]:
            first[p["txn_id"]] = (key, amount, p["from_account_id"])
    expected = {t for t, (_, amount, src) in first.items() if amount > 0 and src in senders}

    ids = defaultdict(list)
    for r in out:
        ids[r.txn_id].append(r.received_at)
    assert set(ids) == expected
    for t, times in ids.items():
        if len(times) > 1:
            assert (max(times) - min(times)) > DELAY


def test_velocity_stream_emits_closed_windows_exactly(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "txn_feed")
    batch = velocity.velocity_windows(feed, more_than=0).collect()
    stream = ingest.read_feed_stream(spark, os.path.join(sf001, "{txn_feed.parquet}"))
    root = str(tmp_path / "vel")
    velocity.stream_velocity(stream, root, more_than=0).awaitTermination()
    got = {tuple(r) for r in velocity.read_windows(spark, root).collect()}
    want = {tuple(r) for r in batch}
    assert got and got <= want
    events = valid_messages(feed).agg(F.max("txn_timestamp")).first()[0]
    closed = {w for w in want if w[1] <= events - DELAY}
    assert closed <= got


def test_velocity_stream_counts_the_first_received_copy(spark, tmp_path):
    """Made-up messages: the copy received first names account a1, a later one in the same batch a2."""
    def message(offset: int, minute: int, txn_id: str, sender: str, sent: str) -> tuple:
        payload = f'{{"txn_id": "{txn_id}", "from_account_id": "{sender}", "amount": 5, "txn_timestamp": "{sent}"}}'
        return (0, offset, dt.datetime(2026, 1, 1, 10, minute, tzinfo=dt.timezone.utc), txn_id, payload)

    rows = [message(1, 9, "t1", "a2", "2026-01-01T10:00:00Z"), message(2, 1, "t1", "a1", "2026-01-01T10:00:00Z"),
            message(3, 5, "t1", "a2", "2026-01-01T10:00:00Z"), message(4, 9, "t2", "a3", "2026-01-02T10:00:00Z")]
    feed = str(tmp_path / "feed")
    spark.createDataFrame(rows, TXN_FEED).write.parquet(feed)
    root = str(tmp_path / "out")
    ingest.stream_ingest(ingest.read_feed_stream(spark, feed), None, None, root).awaitTermination()
    velocity.stream_velocity(ingest.read_first_copies_stream(spark, root), root, more_than=0).awaitTermination()
    assert {r.from_account_id for r in velocity.read_windows(spark, root).collect()} == {"a1"}


def test_layers_restart_from_stored_layer(spark, sf0001, tmp_path):
    sources = read_sources(spark, sf0001).as_dict()
    root = str(tmp_path / "layers")
    full = {(r.layer, r.table_name): r.row_count for r in refresh_all_layers(spark, sources, root).collect()}
    again = {(r.layer, r.table_name): r.row_count
             for r in refresh_all_layers(spark, None, root, start="gold").collect()}
    assert again == {k: v for k, v in full.items() if k[0] in ("gold", "graph")}
    counts = {name: df.count() for name, df in sources.items()}
    assert {k[1]: v for k, v in full.items() if k[0] == "bronze"} == {f"bronze_{n}": c for n, c in counts.items()}
    bronze = spark.read.parquet(os.path.join(root, "bronze_fact_transaction"))
    assert bronze.select("_batch_id", "_ingested_at").distinct().count() == 1


def test_merge_is_idempotent_and_batch_wins(spark, sf001):
    current = read_table(spark, sf001, "fact_transaction")
    batch = valid_messages(read_table(spark, sf001, "txn_feed"))
    once = merge_increment(current, batch)
    twice = merge_increment(once, batch)
    a, b = sorted(map(tuple, once.collect()), key=repr), sorted(map(tuple, twice.collect()), key=repr)
    assert a == b
    assert once.count() == once.select("txn_id").distinct().count()
    feed_ids = {r.txn_id for r in batch.select("txn_id").distinct().collect()}
    assert {r.txn_id for r in once.filter(F.col("source") == "feed").collect()} == feed_ids


def test_upsert_nodes_replaces_by_key(spark):
    existing = spark.createDataFrame([("a", 1), ("b", 2)], "account_id string, v int")
    new = spark.createDataFrame([("b", 20), ("c", 30)], "account_id string, v int")
    got = {tuple(r) for r in upsert_nodes(existing, new, "account_id").collect()}
    assert got == {("a", 1), ("b", 20), ("c", 30)}
    again = {tuple(r) for r in upsert_nodes(upsert_nodes(existing, new, "account_id"), new, "account_id").collect()}
    assert again == got


def test_approx_distincts_within_tolerance(spark, sf001):
    s, g = jobs.gold_tables(spark, sf001)
    exact = {r.customer_id: r for r in g.customer_features.collect()}
    approx = {r.customer_id: r for r in approx_customer_distincts(s.transaction, s.customer).collect()}
    assert set(approx) == set(exact)
    for cid, e in exact.items():
        a = approx[cid]
        assert a.total_txn_count == e.total_txn_count
        for col in ("unique_merchants_total", "unique_merchants_7d"):
            x, y = getattr(e, col), getattr(a, col)
            assert abs(x - y) <= max(1, 0.1 * x) and (x != 0 or y == 0)


def test_trailing_counts_split_buckets_match_brute_force(spark):
    # A busy key spread over many small buckets must count exactly as one window would.
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    times = [base + dt.timedelta(minutes=7 * i + (i % 3)) for i in range(120)]
    rows = [("hot", t) for t in times] + [("cold", base + dt.timedelta(hours=h)) for h in range(5)]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = sorted((r.k, r.ts, r.window_count)
                 for r in trailing_counts(df, "k", "ts", 3600, bucket_seconds=3600).collect())
    want = []
    for k, t in rows:
        n = sum(1 for k2, t2 in rows if k2 == k and t - dt.timedelta(hours=1) <= t2 <= t)
        want.append((k, t.replace(tzinfo=None), n))
    assert got == sorted(want)


def test_sketch_neighbourhoods_close_to_exact(spark, sf001):
    from txnsentry.operators import paths
    from txnsentry.session import materialize

    g = jobs.graph_tables(spark, sf001)
    accounts = materialize(g.accounts.select("account_id"))
    edges = materialize(g.transfers)
    exact = {r.account_id: r.cluster_size for r in paths.neighbourhood_sizes(accounts, edges).collect()}
    approx = {r.account_id: r.cluster_size for r in paths.approx_neighbourhood_sizes(accounts, edges).collect()}
    assert set(approx) == set(exact)
    for a, x in exact.items():
        assert abs(approx[a] - x) <= max(2, 0.06 * x), (a, x, approx[a])
