"""Carrying a batch of feed messages through the stored layers without a full refresh.

Only the days that the batch touches are rewritten in the transaction table, and only the gold
rows of the customers, accounts, account pairs and merchants it touches are computed again.

Gold is stored before silver.  A run that stops in between is finished by applying the same
batch again, because the touched keys follow from the batch and the silver rows it replaces.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.operators.cleaning import positive_amount
from txnsentry.operators.feed import valid_messages
from txnsentry.operators.gold import (as_of_timestamp, gold_account_features, gold_customer_features,
                                      gold_merchant_risk, gold_transaction_pairs)
from txnsentry.operators.silver import enrich_transactions
from txnsentry.operators.upsert import latest_messages
from txnsentry.plans.pipeline import _list_dirs, read_stored, write_by_day
from txnsentry.session import materialize
from txnsentry.sources.layers import add_lineage, new_batch_id, read_layer, write_layer
from txnsentry.sources.schemas import FACT_TRANSACTION, SILVER_TRANSACTION

# Gold table: its key, the transaction columns the key comes from, and its number of transactions.
GOLD_KEYS = {
    "gold_customer_features": (["customer_id"], ["from_customer_id"], "total_txn_count"),
    "gold_account_features": (["account_id"], ["from_account_id"], "total_txn_count"),
    "gold_transaction_pairs": (["from_account_id", "to_account_id"], ["from_account_id", "to_account_id"], "txn_count"),
    "gold_merchant_risk": (["merchant_id"], ["merchant_id"], "total_txns"),
}
MESSAGE = ["msg_partition", "msg_offset"]


def append_bronze(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Append the batch's messages to bronze with lineage columns; those already there are not repeated."""
    path = os.path.join(root, "bronze_txn_feed")
    if "bronze_txn_feed" in _list_dirs(spark, root):
        batch = materialize(batch.join(read_layer(spark, path).select(*MESSAGE), MESSAGE, "left_anti"))
    add_lineage(batch, "txn_feed", new_batch_id(), dt.datetime.now(dt.timezone.utc)).write.mode("append").parquet(path)


def changed_days(stored: DataFrame, fresh: DataFrame, ids: DataFrame) -> list[dt.date | None]:
    """The days on which a stored row of these ids is missing from ``fresh``, or the other way round."""
    days = [r.txn_date for r in stored.select("txn_id", "txn_date").join(ids, "txn_id", "left_semi").select("txn_date").distinct().collect()]
    old = stored.where(on_days(days)).join(ids, "txn_id", "left_semi")
    changed = old.exceptAll(fresh).unionAll(fresh.exceptAll(old))
    return [r.txn_date for r in changed.select("txn_date").distinct().collect()]


def on_days(days: list[dt.date | None]):
    """Whether a row's day is in the list; a literal condition, so that other days' folders are not read."""
    known = [d for d in days if d is not None]
    found = F.col("txn_date").isin(known) if known else F.lit(False)
    return F.coalesce(found, F.lit(False)) | F.col("txn_date").isNull() if None in days else F.coalesce(found, F.lit(False))


def compare_rows(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per key whose row was added, removed or changed in any column."""
    keys, _, count = GOLD_KEYS[name]
    before = old.select(*keys, F.struct(*old.columns).alias("before"))
    after = new.select(*keys, F.struct(*old.columns).alias("after"))
    both = before.join(after, keys, "full_outer").where(~F.col("before").eqNullSafe(F.col("after")))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("updated")
    counts = [F.coalesce(F.col(f"{side}.{count}"), F.lit(0)).cast("bigint").alias(f"txn_count_{side}") for side in ("before", "after")]
    return both.select(F.lit(name).alias("table_name"), F.array(*keys).alias("entity_key"), change.alias("change"), *counts)


def refresh_increment(spark: SparkSession, root: str, batch: DataFrame, as_of=None) -> DataFrame:
    """Apply feed messages to the layers under ``root``; one row per gold row that changed.

    The message received last per transaction replaces every stored row with its id.  The stored
    silver and gold tables then equal a full refresh over the merged transactions with the same
    ``as_of``; graph tables follow with the next export.  The same batch again changes nothing.
    """
    as_of = as_of_timestamp(as_of)
    append_bronze(spark, root, batch)
    dims = {name: read_stored(spark, root, f"silver_{name}") for name in ("customer", "account", "merchant")}
    stored = read_stored(spark, root, "silver_transaction")

    latest = materialize(latest_messages(valid_messages(batch)).select(*FACT_TRANSACTION.fieldNames()))
    ids = latest.select("txn_id")
    fresh = materialize(enrich_transactions(positive_amount(latest), dims["account"], dims["merchant"]).select(*SILVER_TRANSACTION.fieldNames()))
    days = changed_days(stored, fresh, ids)
    replaced = stored.where(on_days(days))
    day_rows = materialize(replaced.join(ids, "txn_id", "left_anti").unionByName(fresh.where(on_days(days))))
    touched = materialize(replaced.join(ids, "txn_id", "left_semi").unionByName(fresh.where(on_days(days)))
                          .select("from_customer_id", "from_account_id", "to_account_id", "merchant_id").distinct())
    current = stored.where(~on_days(days)).unionByName(day_rows)

    build = {
        "gold_customer_features": lambda txn: gold_customer_features(txn, dims["customer"], as_of),
        "gold_account_features": lambda txn: gold_account_features(txn, dims["account"], as_of),
        "gold_transaction_pairs": gold_transaction_pairs,
        "gold_merchant_risk": lambda txn: gold_merchant_risk(txn, dims["merchant"]),
    }
    changes, tables = None, {}
    for name, (keys, sources, _) in GOLD_KEYS.items():
        entities = touched.select(*sources).dropna().distinct()
        new = materialize(build[name](current.join(entities, sources, "left_semi")))
        old = read_stored(spark, root, name)
        entities = entities.toDF(*keys)
        found = compare_rows(name, old.join(entities, keys, "left_semi"), new)
        changes = found if changes is None else changes.unionAll(found)
        tables[name] = old.join(entities, keys, "left_anti").unionByName(new)
    changes = materialize(changes)
    for name in [r.table_name for r in changes.select("table_name").distinct().collect()]:
        write_layer(materialize(tables[name]), os.path.join(root, name))
    _store_days(spark, root, day_rows, days)
    return changes


def _store_days(spark: SparkSession, root: str, rows: DataFrame, days: list[dt.date | None]) -> None:
    """Replace the given days of the stored transactions, also those that have no rows left."""
    if not days:
        return
    path = os.path.join(root, "silver_transaction")
    write_by_day(rows, path, replace_all=False)
    left = {r.txn_date for r in rows.select("txn_date").distinct().collect()}
    for day in set(days) - left:
        write_layer(rows.drop("txn_date").limit(0), os.path.join(path, f"txn_date={day or '__HIVE_DEFAULT_PARTITION__'}"))
