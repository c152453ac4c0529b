"""Byte-pair encoding and decoding of whole texts with a word-end vocabulary.

Frequent words of the corpus are compiled with their ids into a memory-mapped lexicon
(see ``lexicon``); any other word goes through the vocabulary's merges, so the ids never
depend on which words the lexicon holds.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import tempfile
import unicodedata
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnsentry.llm.lexicon import Lexicon, build_lexicon
from txnsentry.session import materialize

# White space as Unicode defines it; the separators U+001C to U+001F are not part of it.
SPACE = r"\t-\r \x85\xa0  -     　"
MEMO_WORDS = 100_000
PART = 500
NO_MERGE = 1 << 30
LONG_WORD = 64
TRACKED_WORDS = 200_000


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printable}
    rest = (b for b in range(256) if b not in letters)
    return letters | {b: chr(256 + i) for i, b in enumerate(rest)}


def character_class(kind: str) -> str:
    """Ranges of the characters below U+10000 with a Unicode property, for the faster built-in engine."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    return "".join(f"{re.escape(m[0][0])}-{re.escape(m[0][-1])}" for m in regex.finditer(rf"\p{{{kind}}}+", every))


class WordBpe:
    """Splits texts into words and words into token ids, as a vocabulary file defines them."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = spec["model"]["vocab"]
        self.end = spec["model"]["end_of_word_suffix"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.byte_ids = np.array([[self.ids[x + end] for x in map(byte_letters().get, range(256))] for end in ("", self.end)], np.int32)
        pairs = [(self.ids[a] * len(self.ids) + self.ids[b], i, self.ids[a + b]) for i, (a, b) in enumerate(merges)]
        self.pairs, self.pair_ranks, merged = np.array(sorted(pairs)).reshape(-1, 3).T
        self.merged = np.zeros(len(merged), np.int32)
        self.merged[self.pair_ranks] = merged
        self.pair_ranks = self.pair_ranks.astype(np.int32)
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        split = split.replace(r"[^\s", f"[^{SPACE}")
        self.find_words = regex.compile(split).findall
        for kind in "LN":
            ranges = character_class(kind)
            split = split.replace(rf"[\p{{{kind}}}]", f"[{ranges}]").replace(rf"\p{{{kind}}}", ranges)
        self.find_common = re.compile(split).findall
        self.is_rare = re.compile("[\U00010000-\U0010ffff]").search
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split

    def words(self, text: str) -> list[str]:
        """The words of a text in order; special tokens stay whole."""
        if any(s in text for s in self.special):
            parts = self.cut_special(text)
            return [w for p in parts for w in ([p] if p in self.special else self._plain(p))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if text.isascii():
            return self.find_common(text.lower())
        # Characters are lowered one by one, so a final sigma has no form of its own.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return (self.find_words if self.is_rare(text) else self.find_common)(text)

    def merge(self, word: str) -> list[int]:
        """Apply the merges to one word, lowest rank first and leftmost among equals.

        Possible merges wait in a heap, and merged letters leave a linked list, so the time hardly
        grows faster than the word.
        """
        if word in self.special:
            return [self.special[word]]
        raw = np.frombuffer(word.encode(), np.uint8)
        codes = self.byte_ids[0][raw]
        codes[-1] = self.byte_ids[1][raw[-1]]
        ranks = self._rank(codes[:-1], codes[1:]).astype(np.int64)
        waiting = (ranks << 32 | np.arange(len(ranks)))[ranks < NO_MERGE].tolist()
        heapq.heapify(waiting)
        ids, size = codes.tolist(), len(self.ids)
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))
        while waiting:
            rank, at = divmod(heapq.heappop(waiting), 1 << 32)
            other = after[at]
            if ids[at] < 0 or other < 0 or self.rank_of.get(ids[at] * size + ids[other]) != rank:
                continue  # one of the two was merged meanwhile
            ids[at], ids[other], after[at] = int(self.merged[rank]), -1, after[other]
            if after[at] >= 0:
                before[after[at]] = at
            for left, right in ((before[at], at), (at, after[at])):
                if left >= 0 and right >= 0 and (new := self.rank_of.get(ids[left] * size + ids[right])) is not None:
                    heapq.heappush(waiting, new << 32 | left)
        return [i for i in ids if i >= 0]

    @cached_property
    def rank_of(self) -> dict[int, int]:
        """Ranks of merges by their pair of ids, for words too long for ``merge_many``."""
        return dict(zip(self.pairs.tolist(), self.pair_ranks.tolist(), strict=True))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of ids; ``NO_MERGE`` if there is none or one is missing (-1)."""
        pair = left.astype(np.int64) * len(self.ids) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.pair_ranks[at], np.int32(NO_MERGE))

    def merge_many(self, words: list[str]) -> dict[str, bytes]:
        """The ids of many words as packed bytes; all words take their next merge together."""
        short = sorted((w for w in words if len(w.encode()) <= LONG_WORD and w not in self.special), key=len)
        done = {w: np.asarray(self.merge(w), "<i4").tobytes() for w in set(words).difference(short)}
        for part in (short[i:i + 5_000] for i in range(0, len(short), 5_000)):
            raw = [w.encode() for w in part]
            sizes = np.array([len(r) for r in raw])
            column = np.arange(sizes.max() + 1)
            ids = np.full((len(part), len(column)), -1, np.int32)
            ids[column < sizes[:, None]] = self.byte_ids[0][np.frombuffer(b"".join(raw), np.uint8)]
            ids[np.arange(len(part)), sizes - 1] = self.byte_ids[1][[r[-1] for r in raw]]
            rows, now = np.arange(len(part)), ids
            ranks = self._rank(ids[:, :-1], ids[:, 1:])
            while len(rows):
                at = ranks.argmin(axis=1)
                best = ranks[np.arange(len(rows)), at]
                ids[rows] = now
                go = best < NO_MERGE
                rows, now, ranks, at, best = (x[go] for x in (rows, now, ranks, at, best))
                each = np.arange(len(rows))
                now[each, at] = self.merged[best]
                now = np.take_along_axis(now, np.minimum(column + (column > at[:, None]), len(column) - 1), 1)
                ranks = np.take_along_axis(ranks, np.minimum(column[:-1] + (column[:-1] > at[:, None]), len(column) - 2), 1)
                ranks[each, at] = self._rank(now[each, at], now[each, at + 1])
                before = np.maximum(at - 1, 0)
                ranks[each, before] = np.where(at > 0, self._rank(now[each, before], now[each, at]), ranks[each, before])
            packed, ends = ids[ids >= 0].astype("<i4").tobytes(), np.cumsum(4 * (ids >= 0).sum(axis=1)).tolist()
            done |= {w: packed[a:b] for w, a, b in zip(part, [0, *ends], ends, strict=False)}
        return done


def token_texts(definition: str) -> list[str]:
    """Token texts by id."""
    spec = json.loads(definition)
    table = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [table.get(i, "") for i in range(max(table) + 1)]


class WordIds:
    """Ids of words as packed bytes, from the lexicon or else by merging."""

    def __init__(self, bpe: WordBpe, lexicon: Lexicon):
        self.bpe, self.lexicon = bpe, lexicon
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text."""
        words = [self.bpe.words(t) if t else [] for t in texts]
        if len(self.known) > MEMO_WORDS:
            self.known = {}
        new = {w: self.lexicon.get(w) for w in set().union(*words).difference(self.known)}
        self.known |= new | self.bpe.merge_many([w for w, ids in new.items() if ids is None])
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


def read_definition(tokenizer: str) -> str:
    with open(tokenizer, encoding="utf-8") as file:
        return file.read()


def once(shared: Broadcast, name: str, build: Callable[[str], object]) -> object:
    """What ``build`` makes of the broadcast definition; a worker process keeps it for its later tasks."""
    kept = shared.value
    if name not in kept:
        kept[name] = build(kept["definition"])
    return kept[name]


def frequent_words(docs: DataFrame, shared: Broadcast, share: float, text: str = "text") -> list[str]:
    """Words that make up at least ``share`` of all words, so at most 1 / ``share`` of them.

    Such a word reaches that share in some partition, so each task reports only its own
    frequent words and no full vocabulary is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, seen, total = once(shared, "bpe", WordBpe), Counter(), 0
        for batch in batches:
            for value in batch.column(0).to_pylist():
                found = bpe.words(value or "")
                seen.update(found)
                total += len(found)
            if len(seen) > TRACKED_WORDS:
                seen = Counter({w: n for w, n in seen.items() if n >= share * total})
        kept = [("", total), *((w, n) for w, n in seen.items() if n >= share * total)]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()),
                                          pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    counts = materialize(docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.where("word = ''").agg(F.sum("n")).first()[0] or 0
    return [r.word for r in counts.where((F.col("n") >= share * total) & (F.col("word") != "")).collect()]


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids", share: float = 2e-5) -> DataFrame:
    """Add the token ids of each whole text as column ``ids`` (replacing one of that name).

    A null or empty text has no ids.  ``share`` only decides which words are looked up
    in the lexicon rather than merged; the result is the same for any value.
    """
    spark = docs.sparkSession
    definition = read_definition(tokenizer)
    bpe = WordBpe(definition)
    shared = spark.sparkContext.broadcast({"definition": definition})  # both passes use a worker's one encoder
    frequent = bpe.merge_many(frequent_words(docs, shared, share, text))
    compiled = build_lexicon((w, np.frombuffer(ids, "<i4").tolist()) for w, ids in frequent.items())
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="lexicon-")), name)
    with open(path, "wb") as file:
        file.write(compiled)
    spark.sparkContext.addFile(path)  # every executor fetches its copy from the driver, new ones too
    kept = docs.drop(ids)
    at = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = once(shared, "words", lambda _: WordIds(once(shared, "bpe", WordBpe), Lexicon(SparkFiles.get(name))))
        for batch in batches:
            coded = [c for i in range(0, len(batch), PART) for c in words.encode(batch.column(at).slice(i, PART).to_pylist())]
            bounds = np.cumsum([0, *(len(c) // 4 for c in coded)])
            values = pa.array(np.frombuffer(b"".join(coded), "<i4"))
            column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, ids])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(coded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of each list of ids as column ``text``: the tokens joined by one space.

    The vocabulary has no decoder of its own, so tokens keep their word-end marks.  A null
    or empty list gives an empty text.
    """
    shared = coded.sparkSession.sparkContext.broadcast({"definition": read_definition(tokenizer)})
    kept = coded.drop(text)
    at = kept.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = once(shared, "tokens", lambda definition: pa.array(token_texts(definition), pa.string()))
        for batch in batches:
            texts = []
            for i in range(0, len(batch), PART):
                lists = batch.column(at).slice(i, PART)
                bounds = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_numpy()])
                parts = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), tokens.take(lists.flatten()))
                texts.append(pc.binary_join(parts, " "))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.concat_arrays(texts) if texts else pa.array([], pa.string())], [*batch.schema.names, text])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(text, T.StringType())]))
