"""Near-duplicate texts by weighted minwise signatures made of darts.

Every element of a weighted set owns a region as wide as its weight, into which darts fall at
random; their places follow from hashes alone, so equal elements get equal darts.  A text
throws only as many darts as it needs for each coordinate to receive some and keeps the
earliest of each.  Two texts agree on a coordinate with the probability of their weighted
Jaccard similarity.  Bands of coordinates find candidates, and exact comparisons follow.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnsentry.operators.components import connected_components
from txnsentry.session import materialize

WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold shares none of these bands once in 20 million times.
BANDS, ROWS = 32, 4
PART = 200
# Leaders that each band chooses one after another.
LEADERS = 2
# An odd base for word hashes and its inverse modulo 2 to the 64th.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def scatter(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers so that their bits look random."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word and the number of its text.  ASCII white space parts words.

    A word's hash is a polynomial in its bytes, taken from running sums over all texts.
    """
    raw = [b" " + t.encode() + b" " for t in texts]
    codes = np.frombuffer(b"".join(raw), np.uint8)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    with np.errstate(over="ignore"):
        up = np.cumprod(np.full(len(codes), BASE, np.uint64))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * up)])
        down = np.cumprod(np.full(len(codes), INVERSE, np.uint64))
        hashes = scatter((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(np.cumsum([len(r) for r in raw]), starts, "right")


def shingles(texts: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``words`` words in each text, and the number of their text.

    A shorter text is one run; one without words has none.
    """
    hashes, owner = word_hashes(texts)
    sizes = np.bincount(owner, minlength=len(texts))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = place <= np.maximum(sizes - words, 0)[owner]
    at = np.flatnonzero(first)
    runs = np.zeros(len(at), np.uint64)
    for i in range(words):
        inside = place[at] + i < sizes[owner[at]]
        runs[inside] = scatter(runs[inside] + hashes[at[inside] + i] + np.uint64(i))
    owner = owner[at]
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return runs[new], owner[new]


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, k: int) -> np.ndarray:
    """The earliest dart of each of ``k`` coordinates for ``n`` weighted sets; 0 throughout for an empty set.

    ``owner`` gives each element's set.  Darts reach a strip of weight at times with
    exponential gaps; strips double in width so that large weights need few of them.
    """
    out = np.zeros((n, k), np.uint64)
    total = np.bincount(owner, weights, n)
    until = np.divide(k * (math.log(k) + 3), total, out=np.zeros(n), where=total > 0)
    strips = np.maximum(np.ceil(np.log2(np.maximum(weights, 1))).astype(int), 0) + 1
    strip = np.concatenate([np.arange(s) for s in strips]) if strips.max(initial=1) > 1 else np.zeros(len(elements), int)
    elements, weights, owner = (np.repeat(x, strips) for x in (elements, weights, owner))
    low = np.where(strip > 0, 2.0 ** (strip - 1), 0.0)
    width = np.where(strip > 0, low, 1.0)
    missing = np.arange(n)
    while len(missing):
        active = np.flatnonzero(np.isin(owner, missing)) if len(missing) < n else np.arange(len(owner))
        seed = scatter(elements[active] + strip[active].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        time, darts, turn = np.zeros(len(active)), [], 0
        while len(active):
            turn += 1
            dart = scatter(seed + np.uint64(turn * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF))
            time = time - np.log(((dart >> np.uint64(11)).astype(float) + 0.5) / 2**53) / width[active]
            keep = time < until[owner[active]]
            active, seed, time, dart = active[keep], seed[keep], time[keep], dart[keep]
            place = scatter(dart + np.uint64(1))
            inside = low[active] + (place >> np.uint64(32)).astype(float) / 2**32 * width[active] < weights[active]
            darts.append((owner[active][inside], (place[inside] & np.uint64(0xFFFFFFFF)) % np.uint64(k), time[inside], dart[inside]))
        if not darts:
            break
        who = np.concatenate([d[0] for d in darts])
        where = np.concatenate([d[1] for d in darts]).astype(int)
        when, which = (np.concatenate([d[i] for d in darts]) for i in (2, 3))
        order = np.argsort(-when, kind="stable")
        filled = np.zeros((n, k), bool)
        out[who[order], where[order]] = which[order]  # the earliest is written last
        filled[who, where] = True
        missing = missing[~filled[missing].all(axis=1) & (total[missing] > 0)]
        until[missing] *= 2
    return out


def sign(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = WORDS, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(id, content, bands): a digest of each text's words and a hash of each band of its signature."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in (frame.iloc[i:i + PART] for i in range(0, len(frame), PART)):
                texts = part["text"].fillna("").tolist()
                elements, owner = shingles(texts, words)
                signature = dart_signatures(elements, np.ones(len(elements)), owner, len(texts), bands * rows)
                folded = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(texts), bands))
                for i in range(rows):
                    folded = scatter(folded + signature[:, i::rows])
                content = [hashlib.md5(" ".join(t.split()).encode()).digest() if t.strip() else None for t in texts]
                yield pd.DataFrame({"id": part["id"], "content": content, "bands": list(folded.view(np.int64))})

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInPandas(run, "id long, content binary, bands array<long>")


def shared_bands(signed: DataFrame) -> DataFrame:
    """(band, id, n) for bands that ``n`` texts share, at least two."""
    banded = signed.select("id", F.explode("bands").alias("band"))
    return banded.join(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band")


def with_leaders(met: DataFrame) -> DataFrame:
    """(band, id, leader): every text of a band with the one that meets most others over all bands.

    The original of many altered copies leads their bands, and a band of n texts gives n - 1 pairs.
    """
    popular = met.join(met.groupBy("id").agg(F.sum("n").alias("met")), "id")
    leaders = popular.groupBy("band").agg(F.min(F.struct((-F.col("met")).alias("met"), "id"))["id"].alias("leader"))
    return met.join(leaders, "band").where("id != leader").select("band", "id", "leader")


def run_sets(docs: DataFrame, ids: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """(id, runs): the distinct word runs of the texts with these ids."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in (frame.iloc[i:i + PART] for i in range(0, len(frame), PART)):
                runs, owner = shingles(part["text"].tolist(), words)
                yield pd.DataFrame({"id": part["id"], "runs": np.split(runs.view(np.int64), np.searchsorted(owner, np.arange(1, len(part))))})

    # The ids grow with the corpus, so texts meet them by key at any size and aren't sent a copy.
    picked = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(ids.distinct().hint("merge"), "id", "left_semi")
    return picked.groupBy("id").agg(F.min("text").alias("text")).mapInPandas(run, "id long, runs array<long>")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs (id, leader) whose sets of word runs have at least the given Jaccard similarity."""
    both = pairs.select("id", "leader").distinct().join(sets, "id").join(sets.select(F.col("id").alias("leader"), F.col("runs").alias("others")), "leader")
    shared = F.size(F.array_intersect("runs", "others"))
    return both.where(shared >= similarity * (F.size("runs") + F.size("others") - shared)).select("id", "leader")


def rare_run_pairs(sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(id, leader) for all pairs from different classes that can be similar.

    Two sets that are alike enough can't differ in all of the first ``1 - similarity`` of their
    runs in any common order.  With the rarest first, few texts meet.  At the first run that two
    sets share, both must also have enough runs left, which keeps texts apart that differ in
    many runs of their own.  The largest class at a run isn't paired with itself.  ``sets`` has
    id, runs and class.
    """
    runs = sets.select("id", "class", F.size("runs").alias("size"), F.explode("runs").alias("run"))
    sizes = runs.groupBy("run", "class").agg(F.count("*").alias("members"))
    counts = sizes.groupBy("run").agg(F.sum("members").alias("n"), F.count("*").alias("classes"), F.max(F.struct("members", "class"))["class"].alias("largest"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("n", "run"))
    first = runs.join(counts, "run").withColumn("left", F.col("size") - place + 1)
    first = first.where((F.col("left") >= F.col("size") * similarity - 1e-9) & (F.col("classes") > 1))
    first = materialize(first.select("id", "run", "size", "left", "class", "largest"))
    one = first.where("class != largest")
    other = first.select(F.col("id").alias("leader"), "run", F.col("size").alias("length"), F.col("left").alias("rest"), F.col("class").alias("their"))
    enough = F.least("left", "rest") * (1 + similarity) >= (F.col("size") + F.col("length")) * similarity - 1e-9
    once = (F.col("leader") < F.col("id")) | (F.col("their") == F.col("largest"))
    meet = (one["run"] == other["run"]) & (F.col("class") != F.col("their")) & once & enough
    return one.join(other, meet).select("id", "leader").distinct()


def similar_texts(docs: DataFrame, texts: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Links (id, leader) that tie similar texts which share a band together.

    Every text is compared with its bands' leaders.  Those that differ from a leader choose
    another among themselves, ``LEADERS`` times in all, which settles large groups of copies.
    Then all texts of a band that holds several classes are compared across these classes,
    those that a leader has settled too, since each may be the only link to another text.
    """
    shared = materialize(shared_bands(texts))
    sets = materialize(run_sets(docs, shared.select("id"), key=key, text=text, words=words))
    met, links = shared, None
    for turn in range(LEADERS):
        asked = materialize(with_leaders(met))
        found = materialize(similar_pairs(asked, sets, similarity))
        links = found if links is None else links.unionAll(found)
        if turn < LEADERS - 1:
            left = asked.join(found, ["id", "leader"], "left_anti").select("band", "id")
            met = materialize(left.join(left.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"))
    known = connected_components(links).select(F.col("node").alias("id"), "component")
    classed = materialize(shared.select("band", "id").join(known, "id", "left").select("band", "id", F.coalesce("component", "id").alias("class")))
    apart = classed.groupBy("band").agg(F.min("class").alias("one"), F.max("class").alias("other")).where("one != other").select("band")
    rest = materialize(sets.join(classed.join(apart, "band", "left_semi").select("id", "class").distinct(), "id"))
    return links.unionAll(similar_pairs(materialize(rare_run_pairs(rest, similarity)), rest, similarity))


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: the key, ``class_id`` (the smallest key of its class) and ``class_size``.

    Texts of equal words, or whose runs of ``words`` words are at least as similar as asked,
    share a class, directly or through others.  Null, empty and blank texts and rows without a
    key are alone; rows that repeat a key count as one document.
    """
    signed = materialize(sign(docs, key=key, text=text, words=words))
    texts = signed.where("content IS NOT NULL AND id IS NOT NULL").groupBy("content").agg(F.min(F.struct("id", "bands")).alias("first"))
    texts = materialize(texts.select("content", "first.*"))
    links = similar_texts(docs, texts, key=key, text=text, words=words, similarity=similarity)
    classes = connected_components(links).withColumnRenamed("node", "id")
    known = texts.join(classes, "id", "left").select("content", F.coalesce("component", "id").alias("class_id"))
    members = signed.select("id", "content").join(known, "content", "left").select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"))
    sizes = members.groupBy("class_id").agg(F.countDistinct(key).alias("class_size"))
    return members.join(sizes, "class_id", "left").select(key, "class_id", "class_size")
