"""Alerts of the live feed across restarts, against counts over the whole feed at once."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from txnsentry import jobs
from txnsentry.operators.feed import valid_messages
from txnsentry.sources.schemas import LIVE_FEED
from txnsentry.sources.tables import read_table
from txnsentry.streaming import alerts, ingest

EPOCH = dt.datetime(1970, 1, 1)
RULES = {"velocity_spikes": (dt.timedelta(hours=1), dt.timedelta(minutes=5), 11),
         "structuring": (dt.timedelta(days=7), dt.timedelta(days=1), 3)}


def by_hand(rows: list[tuple[str, Decimal, dt.datetime]], delay: dt.timedelta) -> Counter:
    """Closed windows from (account, amount, time), counted one transaction at a time."""
    held = defaultdict(list)
    for account, amount, when in rows:
        for pattern, (length, slide, _) in RULES.items():
            if pattern == "velocity_spikes" or 9500 <= amount < 10000:
                start = EPOCH + (when - EPOCH) // slide * slide
                while start + length > when:
                    held[pattern, start, start + length, account].append(amount)
                    start -= slide
    last = max(when for *_, when in rows)
    return Counter((*key, len(a), sum(a)) for key, a in held.items() if len(a) >= RULES[key[0]][2] and key[2] + delay <= last)


def test_restarted_stream_raises_each_alert_once(spark, sf001, tmp_path):
    live = read_table(spark, sf001, "live_feed")
    parsed = valid_messages(live.withColumn("msg_partition", F.lit(0)))
    # Without late messages no window can lose any, however the feed is cut.
    late = parsed.where(F.col("received_at") > F.col("txn_timestamp") + F.expr("interval 50 minutes")).select("msg_offset")
    live = live.join(late, "msg_offset", "left_anti")
    middle = live.agg(F.percentile("msg_offset", 0.5)).first()[0]
    feed, root = str(tmp_path / "feed"), str(tmp_path / "out")
    accounts = jobs.silver_tables(spark, sf001).account
    for part in (live.where(F.col("msg_offset") <= middle), live.where(F.col("msg_offset") > middle), live.limit(0)):
        part.write.mode("append").parquet(feed)
        ingest.stream_ingest(ingest.read_live_stream(spark, feed), None, None, root, delay="30 days").awaitTermination()
        alerts.stream_alerts(ingest.read_first_copies_stream(spark, root), accounts, root).awaitTermination()
    found = alerts.read_alerts(spark, root).collect()
    first = ingest.first_received(valid_messages(live.withColumn("msg_partition", F.lit(0))))
    rows = [tuple(r) for r in first.select("from_account_id", "amount", "txn_timestamp").collect()]
    assert Counter(tuple(r)[:6] for r in found) == by_hand(rows, dt.timedelta(hours=1))
    assert {r.pattern for r in found} == set(RULES)
    owners = {r.account_id: (r.customer_id, r.customer_name, r.customer_country) for r in accounts.collect()}
    assert all(tuple(r)[6:] == owners.get(r.account_id, (None,) * 3) for r in found)


def test_only_closed_windows_alert_and_other_rows_move_the_clock(spark, tmp_path):
    """Made-up messages: three payments near the threshold, then an ordinary one much later."""
    def message(i: int, amount: str, when: dt.datetime) -> tuple:
        payload = {"txn_id": f"t{i}", "from_account_id": "a", "amount": amount, "txn_timestamp": when.isoformat() + "Z"}
        return i, when, f"t{i}", json.dumps(payload)

    start = dt.datetime(2026, 9, 1, 12)
    rows = [message(i, "9500.00", start + dt.timedelta(hours=i)) for i in range(3)] + [message(3, "5", start + dt.timedelta(days=3))]
    feed, root = str(tmp_path / "feed"), str(tmp_path / "out")
    spark.createDataFrame(rows, LIVE_FEED).write.parquet(feed)
    accounts = spark.createDataFrame([], "account_id string, customer_id string, customer_name string, customer_country string")
    ingest.stream_ingest(ingest.read_live_stream(spark, feed), None, None, root).awaitTermination()
    alerts.stream_alerts(ingest.read_first_copies_stream(spark, root), accounts, root).awaitTermination()
    ends = sorted(r.window_end for r in alerts.read_alerts(spark, root).collect())
    assert ends == [dt.datetime(2026, 9, d) for d in (2, 3, 4)]
