"""Mixing sources to target weights with exact quotas and no shuffle of texts.

Documents are dealt at random into blocks within their source.  A source's target fixes how
many of its blocks the mix takes, some of them twice.  A splitting tree then divides these
block quotas among the output shards: each node draws its left half's blocks from a
multivariate hypergeometric distribution.  A shard owns a run of each source's permuted
blocks, so no block is drawn twice in a pass, and documents are shuffled within shards.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsentry.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BITS = 16
BLOCK_DOCS = 64
PLAN = "source string, source_size long, target double, bits int, copies int, blocks long, passed array<long>, bounds array<long>"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> np.ndarray:
    """Split ``share`` of the total by weight; nobody gets over ``most`` times its size, the rest is shared again."""
    caps, weights = np.asarray(sizes, float) * most, np.asarray(weights, float)
    total, open_ = caps.sum() / most * share, caps > 0
    targets = np.where(open_, 0.0, caps)
    while open_.any():
        targets[open_] = (total - caps[~open_].sum()) * weights[open_] / weights[open_].sum()
        over = open_ & (targets > caps)
        if not over.any():
            break
        targets[over] = caps[over]
        open_ &= ~over
    return targets


def split_quotas(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); columns add up to the quotas."""
    out = np.zeros((shards, len(quotas)), np.int64)

    def split(first: int, last: int, left: np.ndarray) -> None:
        if last - first == 1 or not left.sum():
            out[first] = left
            return
        middle = (first + last) // 2
        total = int(left.sum())
        take = total * (middle - first) // (last - first)
        drawn = np.random.default_rng([seed, first, last]).multivariate_hypergeometric(left, take, method="marginals")
        split(first, middle, drawn)
        split(middle, last, left - drawn)

    split(0, shards, np.asarray(quotas, np.int64))
    return out


def first_fit(rows: pd.DataFrame) -> pd.DataFrame:
    """Fill what a source's target leaves with documents of its last block, in random order; the others are passed over."""
    left, passed = int(rows["left"].iloc[0]), []
    for place, size, last in rows.sort_values("place")[["place", "size", "last"]].itertuples(index=False):
        if last and 0 < size <= left:
            left -= size
        else:
            passed.append(place)
    return pd.DataFrame({"source": [rows["source"].iloc[0]], "left": [left], "passed": [passed]})


def mix(docs: DataFrame, *, key: str = "doc_id", source: str = "source", text: str = "text",
        weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2, shard_words: int = 10_000_000,
        seed: int = 7) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``shards`` (one output shard for each time a document is taken).

    Sizes are in words.  Sources, ordered by code point with null last, take the weights in
    turn.  Documents are taken whole; a source misses its target by less than its average
    document, or no document that is left fits.  Null and empty texts have size 0.  Rows with the same
    key are taken together.  The plan has one row per source and is held by the driver.
    Columns of these names in ``docs`` are replaced.
    """
    spark = docs.sparkSession
    place = F.xxhash64(F.col(key), F.lit(seed))
    sized = materialize(docs.select(F.col(source).cast("string").alias("source"), place.alias("place"),
                                    word_count(F.col(text)).alias("size")).groupBy("source", "place").agg(F.sum("size").alias("size")))
    rows = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    plan = pd.DataFrame([r.asDict() for r in rows], columns=["source", "size", "n"])
    plan = plan.sort_values("source", key=lambda s: s.map(lambda x: (x is None, x or "")), ignore_index=True)
    plan["target"] = target_sizes(plan["size"], [weights[i % len(weights)] for i in range(len(plan))], share, most)
    plan["bits"] = [int(np.clip(np.ceil(np.log2(max(n / BLOCK_DOCS, 1))), 0, BLOCK_BITS)) for n in plan["n"]]
    plan["copies"] = [int(t // s) if s else 0 for t, s in zip(plan["target"], plan["size"], strict=True)]
    plan["rest"] = [round(t - c * s) for t, c, s in zip(plan["target"], plan["copies"], plan["size"], strict=True)]

    def table(plan: pd.DataFrame, columns: str) -> DataFrame:
        names = [c.split()[0] for c in columns.split(", ")]
        return spark.createDataFrame([[None if v is None else v for v in r] for r in plan[names].astype(object).values.tolist()], columns)

    def in_source(plan: pd.DataFrame, columns: str) -> DataFrame:
        known = table(plan, "source string, bits int, " + columns).withColumnRenamed("source", "known")
        block = F.when(F.col("bits") > 0, F.expr("shiftrightunsigned(place, 64 - bits)")).otherwise(F.lit(0).cast("long"))
        return sized.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("known"))).drop("known").withColumn("block", block)

    # Whole blocks without the documents that are too large for the rest of the target, then what
    # fits of the next block; so on with later blocks until less than an average document is missing.
    plan["blocks"], plan["passed"], open_ = 0, [[] for _ in plan.index], plan["rest"] > 0
    order = Window.partitionBy("source").orderBy("block")
    while open_.any():
        plan["last"], plan["left"] = plan["blocks"], plan["rest"]
        wide = open_ & (plan["rest"] * plan["n"] >= plan["size"])
        sums = (in_source(plan[wide], "rest long, blocks long").where("block >= blocks AND size <= rest")
                .groupBy("source", "rest", "block").agg(F.sum("size").alias("size")).withColumn("upto", F.sum("size").over(order)))
        ends = {r.source: r for r in sums.groupBy("source").agg(F.min(F.expr("IF(upto > rest, block, NULL)")).alias("last"),
                                                                F.max(F.expr("IF(upto <= rest, upto, 0)")).alias("upto")).collect()}
        for i in plan.index[wide]:
            end = ends.get(plan.at[i, "source"])
            if end:
                plan.at[i, "last"] = 2 ** plan.at[i, "bits"] if end["last"] is None else end["last"]
                plan.at[i, "left"] -= end.upto
        near = (in_source(plan[open_], "rest long, blocks long, last long, left long")
                .where("block = last OR (block >= blocks AND block < last AND size > rest)"))
        fills = {r.source: r for r in near.select("source", "place", "size", "left", (F.col("block") == F.col("last")).alias("last"))
                 .groupBy("source").applyInPandas(first_fit, "source string, left long, passed array<long>").collect()}
        for i in plan.index[open_]:
            fill = fills.get(plan.at[i, "source"])
            plan.at[i, "rest"] = fill.left if fill else plan.at[i, "left"]
            plan.at[i, "passed"] = plan.at[i, "passed"] + (fill.passed if fill else [])
            plan.at[i, "blocks"] = min(plan.at[i, "last"] + 1, 2 ** plan.at[i, "bits"])
        some_fit = np.array([s in ends for s in plan["source"]])
        open_ &= some_fit & (plan["rest"] > 0) & (plan["rest"] * plan["n"] >= plan["size"]) & (plan["blocks"] < 2 ** plan["bits"])

    quotas = [c * 2**b + k for c, b, k in zip(plan["copies"], plan["bits"], plan["blocks"], strict=True)]
    shards = max(1, int(np.ceil(plan["target"].sum() / shard_words))) if len(plan) else 1
    plan["bounds"] = [b.tolist() for b in np.cumsum(split_quotas(quotas, shards, seed), axis=0).T] if len(plan) else []
    plan["source_size"] = plan["size"]

    names = [c.split()[0] for c in PLAN.split(", ")]
    known = table(plan, PLAN).select(F.struct(*names).alias("mix_plan"))
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "shards")]
    placed = (docs.select(*own, word_count(F.col(text)).alias("size"), F.struct(place.alias("place")).alias("mix_place"))
              .join(known, F.col(source).cast("string").eqNullSafe(F.col("mix_plan.source")), "left"))
    plan_, at = F.col("mix_plan"), F.col("mix_place.place")
    own_block = F.when(plan_["bits"] > 0, F.expr("shiftrightunsigned(mix_place.place, 64 - mix_plan.bits)")).otherwise(F.lit(0).cast("long"))
    taken = plan_["copies"] + F.when((own_block < plan_["blocks"]) & ~F.array_contains(plan_["passed"], at), 1).otherwise(0)
    per_pass = F.expr("shiftleft(1L, mix_plan.bits)")

    def shard(turn: Column) -> Column:
        return F.size(F.filter(plan_["bounds"], lambda bound: bound <= turn * per_pass + own_block))

    return placed.select(*own, "size", plan_["source_size"].alias("source_size"), plan_["target"].alias("target"),
                         F.when(taken > 0, F.transform(F.sequence(F.lit(0), taken - 1), shard)).otherwise(F.array().cast("array<int>")).alias("shards"))


def lay_out(mixed: DataFrame, *, key: str = "doc_id", seed: int = 7, parts: int = 8) -> DataFrame:
    """The mix itself: a row for each time a document is taken, grouped by shard and shuffled within it.

    A shard is a run of ``parts`` pieces of about equal size, so that few shards make many even files.
    """
    drawn = mixed.select("*", F.posexplode("shards").alias("turn", "shard")).drop("shards")
    place = F.xxhash64(F.col(key), "turn", F.lit(seed))
    part = F.pmod(place, F.lit(parts)).cast("int")
    files = int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return drawn.repartitionById(files, F.pmod(F.col("shard") * parts + part, F.lit(files)).cast("int")).sortWithinPartitions("shard", part, place)
