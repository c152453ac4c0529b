"""Re-sent transactions are found by hash; stored tables and sketches stay small."""

from __future__ import annotations

import glob
import os

import pytest

from builders import account, customer, frames, ts, txn
from txnsentry.operators.dedup import keep_first, keep_first_of_repeated, newest_first
from txnsentry.operators.gold import approx_customer_distincts
from txnsentry.operators.silver import build_silver_tables
from txnsentry.sources.layers import write_layer


@pytest.mark.parametrize("copies", [None, "copies"])
def test_repeated_and_missing_keys_keep_the_same_row(spark, copies):
    rows = [("a", ts(1), 1), ("a", ts(2), 2), ("b", ts(1), 3), (None, ts(1), 4), (None, ts(3), 5), ("c", None, 6)]
    df = spark.createDataFrame(rows, "k string, at timestamp, v int")
    want = keep_first(df, ["k"], newest_first("at"), copies=copies).collect()
    got = keep_first_of_repeated(df, "k", newest_first("at"), copies=copies).collect()
    assert sorted(map(str, got)) == sorted(map(str, want)) and {r.v for r in got} == {2, 3, 5, 6}


def test_layers_are_stored_in_the_smaller_form(spark, tmp_path):
    write_layer(spark.range(3), str(tmp_path / "t"))
    assert glob.glob(os.path.join(tmp_path, "t", "*.zstd.parquet"))


def test_distinct_merchants_are_held_in_sketches_that_start_small(spark):
    tables = frames(spark, [customer("c1", name="Ann")], [], [account("a1", "c1")], [txn("t1", "a1", 5, ts(1))])
    silver = build_silver_tables(*tables)
    out = approx_customer_distincts(silver.transaction, silver.customer)
    assert "hll_sketch_agg" in out._jdf.queryExecution().optimizedPlan().toString()
    assert out.collect()[0].asDict() == {"customer_id": "c1", "total_txn_count": 1, "unique_merchants_total": 0, "unique_merchants_7d": 0}
