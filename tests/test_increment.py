"""Incremental refresh of the stored layers against a full rebuild."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from conftest import scale_dir

from txnsentry.operators.feed import valid_messages
from txnsentry.operators.upsert import replace_transactions
from txnsentry.plans import increment, pipeline
from txnsentry.sources.tables import read_sources, read_table

TABLES = (*pipeline.SILVER_TABLES, *pipeline.GOLD_TABLES)


def stored(spark, root: str) -> dict[str, Counter]:
    return {name: Counter(map(repr, pipeline.read_stored(spark, root, name).collect())) for name in TABLES}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_increment_equals_a_full_rebuild(spark, tmp_path, scale):
    folder = scale_dir(scale)
    sources = read_sources(spark, folder).as_dict()
    feed = read_table(spark, folder, "txn_feed")
    root, full = str(tmp_path / "layers"), str(tmp_path / "full")
    pipeline.ingest_bronze(spark, sources, root)
    pipeline.build_silver(spark, root)
    pipeline.build_gold(spark, root)
    before = {name: {tuple(r[k] for k in keys): r for r in pipeline.read_stored(spark, root, name).collect()}
              for name, (keys, _, _) in increment.GOLD_KEYS.items()}
    changes = increment.refresh_increment(spark, root, feed).collect()

    merged = replace_transactions(sources["fact_transaction"], valid_messages(feed))
    pipeline.ingest_bronze(spark, sources | {"fact_transaction": merged}, full)
    pipeline.build_silver(spark, full)
    pipeline.build_gold(spark, full)
    after = stored(spark, root)
    assert after == stored(spark, full)

    expected = {}
    for name, (keys, _, count) in increment.GOLD_KEYS.items():
        now = {tuple(r[k] for k in keys): r for r in pipeline.read_stored(spark, full, name).collect()}
        for key in before[name].keys() | now.keys():
            a, b = before[name].get(key), now.get(key)
            if a != b:
                change = "added" if a is None else "removed" if b is None else "updated"
                expected[name, key] = (change, a[count] if a else 0, b[count] if b else 0)
    assert {(r.table_name, tuple(r.entity_key)): (r.change, r.txn_count_before, r.txn_count_after) for r in changes} == expected
    assert len(changes) == len(expected) > 0

    assert increment.refresh_increment(spark, root, feed).count() == 0
    assert stored(spark, root) == after
    assert spark.read.parquet(os.path.join(root, "bronze_txn_feed")).count() == feed.count()
    pipeline.build_silver(spark, root)  # from bronze, with the feed's versions
    assert stored(spark, root) == after
