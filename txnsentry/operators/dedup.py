"""Keeping one row per key.

The survivor is chosen with an aggregate (``min`` of a struct that starts
with the ranking and ends with every column) instead of a window.  An
aggregate combines rows on the map side before the shuffle, so a key that
holds a large share of the table (NULL emails, a chain store's branches, a
default load time) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsentry.session import materialize

LINEAGE_COLUMNS = ("_ingested_at", "_source_table", "_batch_id")


def newest_first(ts: str) -> list[Column]:
    """Ranking terms: non-NULL times first, then the newest."""
    c = F.col(ts)
    return [c.isNull(), -F.unix_micros(c)]


def largest_first(c: str) -> list[Column]:
    col = F.col(c)
    return [col.isNull(), -col]


def keep_first(df: DataFrame, keys: Sequence[str], ranking: Sequence[Column],
               tiebreak: Sequence[str] = (), copies: str | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ranking tuple is smallest.

    ``tiebreak`` columns (ascending, NULL first) settle ties; the remaining
    columns follow, so the choice is deterministic for any input.  NULL keys
    form one group.  ``copies`` names an extra column for the group's row count.
    """
    cols = df.columns
    rest = [c for c in cols if c not in tiebreak]
    order = [r.alias(f"__r{i}") for i, r in enumerate(ranking)]
    packed = F.struct(*order, *[F.col(f"`{c}`") for c in tiebreak], *[F.col(f"`{c}`") for c in rest])
    key_cols = [F.col(f"`{k}`").alias(f"__k{i}") for i, k in enumerate(keys)]
    best = (df.select(*key_cols, packed.alias("__best"))
            .groupBy(*[f"__k{i}" for i in range(len(keys))])
            .agg(F.min("__best").alias("__best"), *([F.count(F.lit(1)).alias(copies)] if copies else [])))
    return best.select(*[F.col(f"__best.`{c}`").alias(c) for c in cols], *([copies] if copies else []))


def keep_first_of_repeated(df: DataFrame, key: str, ranking: Sequence[Column], tiebreak: Sequence[str] = (),
                           copies: str | None = None) -> DataFrame:
    """As ``keep_first`` for a table whose ``key`` seldom repeats, such as a log with a few re-sent rows.

    Only hashes of the key are shuffled to find the repeated ones; rows whose
    hash is alone pass as they are, without a sort or a shuffle of whole rows.
    """
    key_hash = F.xxhash64(f"`{key}`")
    repeated = materialize(df.groupBy(key_hash.alias("__hash")).agg(F.count(F.lit(1)).alias("n"))
                           .where("n > 1").select("__hash"))
    hashed = df.withColumn("__hash", key_hash)
    once = hashed.join(repeated, "__hash", "left_anti").select(*df.columns, *([F.lit(1).cast("long").alias(copies)] if copies else []))
    again = hashed.join(repeated, "__hash", "left_semi").select(*df.columns)
    return once.unionByName(keep_first(again, [key], ranking, tiebreak, copies))


def keep_first_by_id(df: DataFrame, keys: Sequence[str], ranking: Sequence[Column], id_col: str) -> DataFrame:
    """As ``keep_first`` with ``id_col`` as the tie-break, for tables whose ids are unique.

    The winner of each group is chosen from the keys, the ranking and the id
    alone, and the winning rows are fetched back with a semi-join on the id,
    so columns the caller never uses are pruned from the scan.
    """
    order = [r.alias(f"__r{i}") for i, r in enumerate(ranking)]
    packed = F.struct(*order, F.col(f"`{id_col}`").alias("__id"))
    key_cols = [F.col(f"`{k}`").alias(f"__k{i}") for i, k in enumerate(keys)]
    winners = (df.select(*key_cols, packed.alias("__best"))
               .groupBy(*[f"__k{i}" for i in range(len(keys))])
               .agg(F.min("__best").alias("__best"))
               .select(F.col("__best.__id").alias(id_col)))
    return df.join(winners, id_col, "left_semi")


def drop_lineage(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in LINEAGE_COLUMNS if c in df.columns])
