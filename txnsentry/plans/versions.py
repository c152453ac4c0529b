"""Histories of stored tables: which rows held when, extended by each refresh.

Only what a refresh changes is appended: a new version of every row that is new or differs, and
an end mark for every row that is gone.  A version ends where the next entry of its key begins,
so nothing that was stored before is ever rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnsentry.operators.gold import as_of_timestamp, ts_literal
from txnsentry.session import materialize
from txnsentry.sources.layers import read_layer


def _latest(entries: DataFrame, key: str, row: Column) -> DataFrame:
    """The newest entry of each key that still has a row: the key and ``known``."""
    newest = entries.groupBy(key).agg(F.max_by(F.struct("present", row.alias("known")), "valid_from").alias("entry"))
    return newest.where("entry.present").select(key, "entry.known")


def extend_history(spark: SparkSession, path: str, table: DataFrame, key: str, at: dt.datetime | str, first: bool = False) -> None:
    """Append what ``table`` changes at the instant ``at``, which must not lie before the last refresh.

    ``first`` starts the history.  The same refresh again appends nothing.
    """
    columns = table.columns
    row = F.struct(*columns)
    at = ts_literal(as_of_timestamp(at))
    if first:
        changed = table.select(*columns, F.lit(True).alias("present"))
    else:
        both = (_latest(read_layer(spark, path), key, row).join(table.select(key, row.alias("now")), key, "full_outer")
                .where(~F.col("known").eqNullSafe(F.col("now"))))
        kept = (F.col(f"now.{c}").alias(c) for c in columns if c != key)
        changed = materialize(both.select(key, *kept, F.col("now").isNotNull().alias("present")).select(*columns, "present"))
    changed.withColumn("valid_from", at).write.mode("append").parquet(path)


def read_history(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Every version: ``key``, ``valid_from``, ``valid_to`` (NULL while current) and the other columns."""
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    entries = read_layer(spark, path).withColumn("valid_to", following).where("present").drop("present")
    return entries.select(key, "valid_from", "valid_to", *(c for c in entries.columns if c not in (key, "valid_from", "valid_to")))


def as_it_stood(history: DataFrame, at: dt.datetime | str) -> DataFrame:
    """The table as its last refresh up to ``at`` left it."""
    at = ts_literal(as_of_timestamp(at))
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")
