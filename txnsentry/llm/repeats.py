"""Removal of passages that an earlier document holds, down to single bytes.

A suffix array would show every repeated string as neighbouring suffixes, but moving a tuple
for every byte costs many times the corpus.  Here only a sample of suffixes is sorted, chosen
by content as induced sorting does: each stretch of ``span`` bytes has one anchor, its ``key``
bytes of least hash, wherever it occurs.  The stretches that share an anchor form a segment,
and their results are induced from it:

1. Segment tuples are sorted by anchor and content.  A segment that also occurs in an earlier
   document is removed whole.
2. Where segments agree on the anchor but not throughout, a repeat begins or ends.  Their
   bytes are fetched and their stretches sorted in the same way.

Sorting happens in groups of anchors; a segment that is common within a batch of documents
leaves it once.  Where very many segments differ around one anchor, as around a line that
most documents hold, their stretches are dealt out by content instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.llm.minhash import BASE, INVERSE, scatter
from txnsentry.session import materialize

SPAN = 50
KEY = 16
SLICE = 1 << 19
# A byte's place in its document, with bits of the text's checksum above it: rows that share
# an id but not a text are told apart by them.
PLACE_BITS = 40
FIELDS = (("anchor", "<u4"), ("content", "<u8"), ("doc", "<i8"), ("place", "<i8"), ("size", "<u1"))
FOUND = "doc long, place long, size int, anchor long"


class Hashes:
    """Hashes of any substring of a byte array from running sums."""

    def __init__(self, codes: np.ndarray):
        self.down = np.cumprod(np.full(len(codes) + 1, INVERSE, np.uint64))
        up = np.cumprod(np.full(len(codes), BASE, np.uint64))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum((codes + np.uint64(1)) * up)])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scatter((self.sums[ends] - self.sums[starts]) * self.down[starts])


def segments(codes: np.ndarray, bounds: np.ndarray, span: int = SPAN, key: int = KEY) -> tuple[np.ndarray, ...]:
    """(anchor hash, content hash, text number, start, stretches) of each segment of some texts.

    ``bounds`` holds the texts' starts in ``codes`` and the end.  A segment is a run of
    starts whose stretches share one anchor; texts shorter than ``span`` have none.
    """
    if len(codes) < span:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, int, int, int))
    hashes = Hashes(codes)
    at = np.arange(len(codes) - key + 1)
    keys = hashes(at, at + key)
    least = keys & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    window, reach = span - key + 1, 1
    while reach < window:
        step = min(reach, window - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(anchor)]
    whole = np.arange(len(anchor)) + span <= bounds[1:][text]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new & whole)
    stops = np.append(np.flatnonzero(new | ~whole), len(anchor))
    ends = stops[np.searchsorted(stops, starts, "right")]
    return keys[anchor[starts]], hashes(starts, ends - 1 + span), text[starts], starts, ends - starts


def runs(*columns: np.ndarray) -> np.ndarray:
    """True where a row of sorted columns differs from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def earliest(new: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For rows sorted by group and document, the first document of each row's group."""
    return doc[new][np.cumsum(new) - 1]


def cut_segments(docs: DataFrame, buckets: int, span: int) -> DataFrame:
    """Packed segments of all texts: a row for each batch and group of anchors.

    Of segments that repeat within a batch only the earliest document's stay; the others are
    known to be repeats and travel along as such, dealt out by document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column(0).to_numpy(), batch.column(2).to_numpy().astype(np.int64) << PLACE_BITS
            bytes_ = batch.column(1)
            offsets = np.frombuffer(bytes_.buffers()[1], np.int32)[bytes_.offset:bytes_.offset + len(bytes_) + 1].astype(np.int64)
            data = np.frombuffer(bytes_.buffers()[2] or b"", np.uint8)
            # Texts in slices of bounded size; a slice ends where the next one's first stretch begins.
            sizes = np.diff(offsets)
            pieces = np.maximum(-(-sizes // SLICE), 1)
            owner = np.repeat(np.arange(len(ids)), pieces)
            shift = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * SLICE
            lengths = np.minimum(sizes[owner] - shift, SLICE + span - 1)
            group = np.cumsum(lengths) // SLICE
            parts = []
            for which in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(group)) + 1):
                first = offsets[owner[which]] + shift[which]
                codes = np.concatenate([data[a:a + n] for a, n in zip(first, lengths[which], strict=True)]) if len(which) else data[:0]
                bounds = np.concatenate([[0], np.cumsum(lengths[which])])
                anchor, content, text, start, size = segments(codes, bounds, span)
                row = owner[which][text]
                parts.append((anchor, content, ids[row], start - bounds[text] + shift[which][text] + tags[row], size))
            anchor, content, doc, place, size = map(np.concatenate, zip(*parts, strict=True))
            bucket, anchor = (anchor % np.uint64(buckets)).astype(np.int64), (anchor // np.uint64(buckets)).astype("<u4")
            order = np.lexsort((doc, content, anchor, bucket))
            anchor, content, doc, place, size, bucket = (c[order] for c in (anchor, content, doc, place, size, bucket))
            repeat = doc > earliest(runs(bucket, anchor, content), doc) if len(doc) else np.empty(0, bool)
            bucket[repeat] = (scatter(doc[repeat]) % np.uint64(buckets)).astype(np.int64)
            anchor[repeat] = content[repeat] = 0  # not needed any more, and zeros take no room
            for known in (False, True):
                which = np.flatnonzero(repeat == known)
                if known:
                    which = which[np.lexsort((place[which], doc[which], bucket[which]))]
                columns = [c[which] for c in (anchor, content, doc, place, size)]
                groups = bucket[which]
                cuts = np.flatnonzero(runs(groups)) if len(groups) else np.empty(0, int)
                ends = np.append(cuts[1:], len(groups))[:len(cuts)]
                packed = [pa.array([c[a:b].astype(t).tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary())
                          for c, (_, t) in zip(columns, FIELDS, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(groups[cuts]), pa.array([known] * len(cuts), pa.bool_()), *packed],
                                                 ["bucket", "known", *(n for n, _ in FIELDS)])

    return docs.mapInArrow(run, "bucket long, known boolean, " + ", ".join(f"{n} binary" for n, _ in FIELDS))


def compare_segments(packed: DataFrame) -> DataFrame:
    """Repeats (anchor null) and, where anchors agree but segments don't, the segments to compare byte by byte."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        known = np.array(table["known"].to_pylist())
        sizes = np.array([len(b) for b in table["size"].to_pylist()])
        anchor, content, doc, place, size = (np.frombuffer(b"".join(table[n].to_pylist()), t) for n, t in FIELDS)
        known = np.repeat(known, sizes)
        done = [c[known] for c in (doc, place, size.astype(np.int64))]
        if known.any():  # neighbouring segments leave as one
            order = np.lexsort((done[1], done[0]))
            one, at, length = (c[order] for c in done)
            first = np.flatnonzero(runs(one, at - np.cumsum(length) + length))
            done = [one[first], at[first], np.add.reduceat(length, first)]
        anchor, content, doc, place, size = (c[~known] for c in (anchor, content, doc, place, size))
        order = np.lexsort((doc, content, anchor))
        anchor, content, doc, place, size = (c[order] for c in (anchor, content, doc, place, size))
        new_anchor, new = (runs(anchor), runs(anchor, content)) if len(anchor) else (np.empty(0, bool),) * 2
        repeat = doc > earliest(new, doc) if len(doc) else new
        group = np.cumsum(new_anchor) - 1
        partly = ~repeat & (np.bincount(group[new], minlength=group.max(initial=-1) + 1) > 1)[group] if len(doc) else new
        name = scatter(anchor.astype(np.uint64) + np.uint64(key[0].as_py()) * np.uint64(2**32)).astype(np.int64)
        out = [np.concatenate([d, c[repeat], c[partly]]) for d, c in zip(done, (doc, place, size), strict=True)]
        unknown = np.arange(len(out[0])) < len(out[0]) - partly.sum()
        names = np.concatenate([np.zeros(unknown.sum(), np.int64), name[partly]])
        return pa.table([pa.array(out[0]), pa.array(out[1]), pa.array(out[2].astype(np.int32)), pa.array(names, mask=unknown)],
                        names=["doc", "place", "size", "anchor"])

    return packed.groupBy("bucket").applyInArrow(run, FOUND)


def fetch_bytes(docs: DataFrame, wanted: DataFrame, span: int) -> DataFrame:
    """The wanted segments with their bytes."""
    lists = wanted.groupBy("doc").agg(F.collect_list(F.struct("place", "size", "anchor", "common")).alias("wanted"))
    joined = docs.join(lists, "doc").select("doc", "data", "tag", F.explode("wanted").alias("s"))
    place = F.col("s.place") % (1 << PLACE_BITS)
    return (joined.where(F.shiftright("s.place", PLACE_BITS) == F.col("tag"))
            .select("doc", "s.*", F.substring("data", place.cast("int") + 1, F.col("s.size") + span - 1).alias("data")))


def join_neighbours(row: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment, first stretch and length of each run of neighbouring stretches."""
    order = np.lexsort((inner, row))
    row, inner = row[order], inner[order]
    first = np.flatnonzero(runs(row, inner - np.arange(len(inner)))) if len(row) else row
    return row[first], inner[first], np.diff(np.append(first, len(row))).astype(np.int32)


def spread_common(cut: DataFrame, span: int) -> DataFrame:
    """Replace segments with a common anchor by their stretches, whose anchor is their content's hash.

    They have no bytes.  Those that an earlier document of the batch holds are known to be
    repeats: their data is null, and their anchor comes from the document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, names = batch.column("common"), ["doc", "place", "size", "anchor", "data"]
            yield batch.filter(pc.invert(common)).select(names)
            batch = batch.filter(common)
            if not batch.num_rows:
                continue
            data = batch.column("data").to_pylist()
            doc, place, size = (batch.column(n).to_numpy() for n in names[:3])
            row = np.repeat(np.arange(len(doc)), size)
            inner = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            start = np.cumsum([0, *map(len, data)])[:-1][row] + inner
            content = Hashes(np.frombuffer(b"".join(data), np.uint8))(start, start + span)
            order = np.lexsort((doc[row], content))
            row, inner, content = row[order], inner[order], content[order]
            repeat = doc[row] > earliest(runs(content), doc[row])
            again, first, count = join_neighbours(row[repeat], inner[repeat])
            # In text order, in which neighbours' fields are alike and take less room.
            rest = np.flatnonzero(~repeat)[np.argsort(order[~repeat])]
            row, inner, content = row[rest], inner[rest], content[rest]
            ones = np.ones(len(row), np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(doc[row]), pa.array(place[row] + inner), pa.array(ones),
                                              pa.array(content.view(np.int64)), pa.array([b""] * len(row), pa.binary())], names)
            yield pa.RecordBatch.from_arrays([pa.array(doc[again]), pa.array(place[again] + first), pa.array(count),
                                              pa.array(scatter(doc[again]).view(np.int64)), pa.nulls(len(again), pa.binary())], names)

    return cut.mapInArrow(run, FOUND + ", data binary")


def compare_stretches(cut: DataFrame, buckets: int, span: int) -> DataFrame:
    """The single stretches of the fetched segments that an earlier document holds."""
    def run(table: pa.Table) -> pa.Table:
        known = table.filter(pc.is_null(table["data"]))
        table = table.filter(pc.is_valid(table["data"]))
        data = table["data"].to_pylist()
        doc, place, size, anchor = (table[n].to_numpy() for n in ("doc", "place", "size", "anchor"))
        hashes = Hashes(np.frombuffer(b"".join(data), np.uint8))
        base = np.cumsum([0, *map(len, data)])
        row = np.repeat(np.arange(len(doc)), size)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        start = base[row] + inner
        # A stretch without bytes has its content in its anchor.
        content = hashes(start, np.minimum(start + span, base[row + 1]))
        order = np.lexsort((doc[row], content, anchor[row]))
        row, inner = row[order], inner[order]
        repeat = doc[row] > earliest(runs(anchor[row], content[order]), doc[row]) if len(row) else np.empty(0, bool)
        row, first, count = join_neighbours(row[repeat], inner[repeat])
        columns = [np.concatenate([known[n].to_numpy(), c]) for n, c in (("doc", doc[row]), ("place", place[row] + first), ("size", count))]
        return pa.table([*map(pa.array, columns), pa.nulls(len(columns[0]), pa.int64())], names=["doc", "place", "size", "anchor"])

    return cut.withColumn("bucket", F.pmod("anchor", F.lit(buckets))).groupBy("bucket").applyInArrow(run, FOUND)


def remove_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", span: int = SPAN, bucket_bytes: int = 1 << 24) -> DataFrame:
    """Add ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``spans`` (start and end of each removed run).

    A byte goes if a string of ``span`` bytes that covers it also starts in a document with a
    smaller key.  Strings are judged on the input and never cross documents.  A null text is
    empty.  Rows that share a key don't count as earlier than each other, and rows without a
    key are kept whole and remove nothing.  Columns of these names in ``docs`` are replaced.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    keyed = docs.select(F.col(key).cast("long").alias("doc"), data.alias("data")).withColumn("tag", F.crc32("data") % (1 << 16))
    known = keyed.where("doc IS NOT NULL AND length(data) >= " + str(span))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = 1 + total // bucket_bytes
    found = materialize(compare_segments(cut_segments(known, buckets, span)))
    wanted = found.where("anchor IS NOT NULL")
    common = wanted.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > bucket_bytes >> 10).select("anchor", F.lit(True).alias("common"))
    wanted = wanted.join(F.broadcast(common), "anchor", "left").withColumn("common", F.coalesce("common", F.lit(False)))
    # Stretches take about four times the work space of the segments that they come from.
    partly = compare_stretches(spread_common(fetch_bytes(known, wanted, span), span), 4 * buckets, span)
    repeats = found.where("anchor IS NULL").unionAll(partly)
    lists = materialize(repeats.groupBy("doc").agg(F.collect_list(F.struct("place", "size")).alias("repeats")))

    own = docs.drop("kept", "n_bytes", "n_removed", "spans")
    joined = own.withColumn("doc", F.col(key).cast("long")).join(lists, "doc", "left").drop("doc")
    names = own.columns
    at = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            lists_, tags = batch.column(len(names)), batch.column(len(names) + 1).to_pylist()
            flat, bounds = lists_.flatten(), np.concatenate([[0], np.cumsum([len(x) if x.is_valid else 0 for x in lists_])])
            places, sizes = flat.field(0).to_numpy(), flat.field(1).to_numpy()
            for i, value in enumerate(batch.column(at).cast(pa.binary()).fill_null(b"")):
                value = value.as_py()
                place, size = places[bounds[i]:bounds[i + 1]], sizes[bounds[i]:bounds[i + 1]]
                own_ = place >> PLACE_BITS == tags[i]
                start = place[own_] & ((1 << PLACE_BITS) - 1)
                order = start.argsort()
                start, end = start[order], np.maximum.accumulate((start + size[own_] + span - 1)[order])
                first = np.flatnonzero(np.append(True, start[1:] > end[:-1])) if len(start) else start
                start, end = start[first], end[np.append(first[1:], len(end)) - 1] if len(first) else start
                edges = [0, *np.column_stack([start, end]).ravel().tolist(), len(value)]
                kept.append(b"".join(value[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(len(value) - len(kept[-1]))
                spans.append([{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist(), strict=True)])
            lengths = [len(k) + r for k, r in zip(kept, removed, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(names)], pa.array(kept, pa.binary()), pa.array(lengths, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                [*names, "kept", "n_bytes", "n_removed", "spans"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema.fields)
    return (joined.select(*names, "repeats", (F.crc32(data) % (1 << 16)).alias("tag"))
            .mapInArrow(run, f"{fields}, kept binary, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>"))
