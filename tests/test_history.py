"""Point-in-time features against the customer features of gold tables built at each instant."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from builders import UTC
from pyspark.sql import functions as F

from txnsentry.operators.gold import gold_customer_features
from txnsentry.operators.history import point_in_time_features

COLUMNS = ["txn_count_24h", "txn_count_7d", "avg_amount_30d", "stddev_amount_30d", "unique_merchants_7d", "max_single_txn"]


def test_features_equal_a_gold_table_built_just_before(spark):
    draw = random.Random(4)
    start = dt.datetime(2026, 3, 1, tzinfo=UTC)
    hours = [0, 0, 5, 24, 24 * 7, 24 * 8, 24 * 30, 24 * 31]
    rows = []
    for i in range(70):
        when = start + dt.timedelta(hours=draw.choice(hours) + draw.choice([0, 0, 24, 48]), minutes=draw.choice([0, 0, 7]))
        rows.append((f"t{i}", f"c{i % 3}", when if i % 23 else None, i % 5 == 0, Decimal(draw.randint(100, 90000)) / 100,
                     draw.choice([None, "m1", "m2", "m3"]), 1, False))
    txn = spark.createDataFrame(rows, "txn_id string, from_customer_id string, txn_timestamp timestamp, is_flagged boolean, "
                                      "amount decimal(15,2), merchant_id string, hour_of_day int, is_international boolean").cache()
    customers = spark.createDataFrame([(f"c{i}", "n", "GBR", 1.0) for i in range(3)], "customer_id string, name string, country string, risk_score double")
    found = {r.txn_id: tuple(r[c] for c in COLUMNS) for r in point_in_time_features(txn).collect()}
    assert set(found) == {r[0] for r in rows if r[2]}
    for when in sorted({r[2] for r in rows if r[2]}):
        gold = gold_customer_features(txn.where(F.col("txn_timestamp") < F.lit(when)), customers, as_of=when)
        known = {r.customer_id: tuple(r[c] for c in COLUMNS) for r in gold.collect()}
        for txn_id, customer, at, *_ in rows:
            if at == when:
                assert found[txn_id] == known.get(customer, (0, 0, None, None, 0, None)), (txn_id, when)
