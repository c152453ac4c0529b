"""Packing of token pieces into as few sequences of bounded length as possible.

Only the number of pieces of each length decides how they are packed.  Patterns of up to three
lengths that fill a sequence exactly are enumerated, and non-negative least squares finds how
often to repeat each so that together they use up the lengths there are.  The rounded counts
leave a few pieces over, which go where they fit best.  Every piece then takes the next free
place for its length, so pieces never meet in one task.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnsentry.llm.bpe import byte_letters, once, read_definition
from txnsentry.llm.token_counts import PATTERN
from txnsentry.session import materialize

CAPACITY = 1024
ROUNDS = 200
# Pieces numbered together by one task, about.
NUMBERED = 250
# Texts encoded before their ids are handed on.
PART = 200
Pattern = tuple[int, ...]


def byte_encoding(definition: str) -> tiktoken.Encoding:
    """The encoding that a byte-level vocabulary file defines, with its special tokens."""
    spec = json.loads(definition)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    codes = {letter: byte for byte, letter in byte_letters().items()}
    ranks = {bytes(map(codes.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def cut_pieces(docs: DataFrame, tokenizer: str, *, capacity: int = CAPACITY, end: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: the key, ``piece``, ``start``, ``length`` and ``ids``.

    A document is its token ids and then ``end``; a null or empty text has only that.  Longer
    ones are cut so that every piece but the first is full.  ``ids`` holds little-endian 32-bit
    numbers.  Rows that repeat a key, or have none, are documents of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"definition": read_definition(tokenizer)})
    picked = docs.select(key, text)
    fields = [picked.schema[key], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
              T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = once(shared, "encoding", byte_encoding).encode_to_numpy
        for whole in batches:
            for batch in (whole.slice(i, PART) for i in range(0, len(whole), PART)):
                coded = [np.append(encode(t or "", allowed_special="all"), end).astype("<u4") for t in batch.column(1).to_pylist()]
                sizes = np.array([len(c) for c in coded])
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(coded)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                stop = sizes[row] - capacity * (pieces[row] - 1 - piece)
                start = np.maximum(stop - capacity, 0)
                ids = [coded[r][a:b].tobytes() for r, a, b in zip(row.tolist(), start.tolist(), stop.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(stop - start), pa.array(ids, pa.binary())],
                    [f.name for f in fields])

    return picked.mapInArrow(run, T.StructType(fields))


def full_patterns(counts: np.ndarray) -> np.ndarray:
    """Every choice of up to three lengths in use that adds up to the capacity; 0 stands for none."""
    capacity = len(counts) - 1
    one, two = np.meshgrid(np.arange(capacity // 3 + 1), np.arange(capacity // 2 + 1), indexing="ij")
    patterns = np.column_stack([one.ravel(), two.ravel(), capacity - one.ravel() - two.ravel()])
    patterns = patterns[(patterns[:, 0] <= patterns[:, 1]) & (patterns[:, 1] <= patterns[:, 2])]
    return patterns[((patterns == 0) | (counts[patterns] > 0)).all(axis=1)]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """How often to repeat each pattern, by non-negative least squares against the counts of lengths.

    Accelerated descent, with a step for each pattern by how much others share its lengths.
    """
    size = patterns.shape[1]
    sharing = np.bincount(patterns.ravel(), minlength=len(counts)).astype(float)
    sharing[0] = 0
    step = 1 / sharing[patterns].sum(axis=1)
    repeats = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(rounds):
        surplus = np.bincount(patterns.ravel(), np.repeat(ahead, size), len(counts)) - counts
        surplus[0] = 0
        moved = np.maximum(ahead - step * surplus[patterns].sum(axis=1), 0)
        faster = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        if ((ahead - moved) * (moved - repeats)).sum() > 0:
            faster = 1.0
        ahead = moved + (pace - 1) / faster * (moved - repeats)
        repeats, pace = moved, faster
    return repeats


def best_fit(counts: np.ndarray) -> list[tuple[Pattern, int]]:
    """Pack the longest first, each where the least room is left; equal sequences are handled at once."""
    capacity = len(counts) - 1
    open_: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = next((r for r in range(length, capacity) if open_.get(r)), capacity)
            held, many = open_[room].pop() if room < capacity else ((), left)
            fit = min(room // length, left)
            used = min(many, left // fit)
            if room < capacity and many > used:
                open_[room].append((held, many - used))
            open_[room - length * fit].append((held + (length,) * fit, used))
            left -= fit * used
    return [group for groups in open_.values() for group in groups]


def plan(counts: np.ndarray) -> list[tuple[Pattern, int]]:
    """Patterns of lengths with their numbers of sequences; together they hold exactly ``counts[n]`` pieces of length n."""
    counts = np.asarray(counts, np.int64).copy()
    counts[0] = 0
    patterns, chosen = full_patterns(counts), []
    repeats = np.rint(fit_repeats(patterns, counts)).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        pattern = tuple(n for n in patterns[i].tolist() if n)
        many = min(int(repeats[i]), *(int(counts[n]) // pattern.count(n) for n in pattern))
        if many > 0:
            np.subtract.at(counts, list(pattern), many)
            chosen.append((pattern, many))
    return chosen + best_fit(counts)


def places(packed: list[tuple[Pattern, int]]) -> tuple[np.ndarray, ...]:
    """Runs of places for equally long pieces, in order: length, first place, its sequence, and the offset in each.

    The places of a run lie in consecutive sequences.
    """
    first = np.cumsum([0, *(many for _, many in packed)])
    runs = [(length, many, int(sequence), offset) for (pattern, many), sequence in zip(packed, first, strict=False)
            for length, offset in zip(pattern, np.cumsum([0, *pattern]).tolist(), strict=False)]
    length, many, sequence, offset = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    before = np.cumsum(many) - many
    return length, before - before[np.searchsorted(length, length)], sequence, offset


def numbered(pieces: DataFrame, length: str, order: list[str], total: int) -> DataFrame:
    """Number the pieces of each length from 0 in column ``place``.

    A length may be that of most pieces, so its pieces are dealt out by a hash and only the
    sizes of these shares are added up in one place.
    """
    shares = max(1, min(total // NUMBERED, math.isqrt(total) * 4))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64(*order), F.lit(shares)))
    sizes = dealt.groupBy(length, "share").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(length).orderBy("share")) - F.col("n")
    own = F.row_number().over(Window.partitionBy(length, "share").orderBy(*order))
    return (dealt.withColumn("own", own).join(sizes.select(length, "share", before.alias("before")), [length, "share"])
            .withColumn("place", F.col("before") + F.col("own") - 1).drop("share", "own", "before"))


def pack(pieces: DataFrame, *, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the sequence that holds a piece and where it starts there.

    Sequences are filled without gaps and never beyond ``capacity``; columns of these names are
    replaced.  Pieces without a length, or of length 0, get neither.  The plan is made from at
    most ``capacity`` counts, and its size depends on ``capacity`` alone.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy(F.col(length).alias("length")).agg(F.count("*").alias("n")).where("length > 0").limit(capacity + 1).collect():
        if row.length > capacity:
            raise ValueError(f"a piece of length {row.length} is longer than a sequence of {capacity}")
        counts[row.length] = row.n
    lengths, first, sequence, offset = places(plan(counts))
    shared = pieces.sparkSession.sparkContext.broadcast((lengths << 40 | first, sequence - first, offset))
    kept = pieces.columns
    rows = numbered(pieces.where(F.col(length) > 0), length, [c for c in kept if c != length], int(counts.sum()))
    at, number = rows.columns.index(length), rows.columns.index("place")
    fields = [*(pieces.schema[c] for c in rows.columns if c != "place"), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, base, offsets = shared.value
        for batch in batches:
            place = batch.column(number).to_numpy()
            found = np.searchsorted(runs, batch.column(at).to_numpy().astype(np.int64) << 40 | place, "right") - 1
            columns = [c for i, c in enumerate(batch.columns) if i != number]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(base[found] + place), pa.array(offsets[found])], [f.name for f in fields])

    placed = rows.mapInArrow(run, T.StructType(fields))
    rest = pieces.where(F.col(length).isNull() | (F.col(length) <= 0))
    return placed.unionByName(rest, allowMissingColumns=True).select(*kept, "sequence_id", "offset")
