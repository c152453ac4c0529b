"""Packing, spelling variants and infilling against brute force and exact round trips.

All texts and words are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnsentry.llm import infilling, jobs, packing, spelling

DOCS = "doc_id long, text string, length string, n string"
TEXTS = [None, "", " ", "a", "héllo wörld 中文 😀 " * 40, "x" * 7000, "<|endoftext|> and <P> markers", "word " * 3000, "same text", "same text"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with a repeated row, a missing key and columns that clash with outputs."""
    rows = [(i, t, "own", "own") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no key", None, None)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_pieces_hold_every_token_once(odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = jobs.vocabulary(jobs.BYTE_DEFINITION)
    known, pieces = Tokenizer.from_file(path), defaultdict(list)
    for r in packing.cut_pieces(odd_docs.where("doc_id IS NOT NULL").distinct(), path, capacity=100).orderBy("doc_id", "piece").collect():
        assert r.length == 100 or (r.piece == 0 and 0 < r.length < 100)
        assert (r.piece, r.start) == (len(pieces[r.doc_id]), sum(map(len, pieces[r.doc_id])))
        pieces[r.doc_id].append(np.frombuffer(r.ids, "<u4").tolist())
    expected = {i: [*known.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}
    assert {i: sum(p, []) for i, p in pieces.items()} == expected
    assert packing.pack(packing.cut_pieces(no_docs, path)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_plan_places_every_length(seed):
    draw = np.random.default_rng(seed)
    capacity = int(draw.integers(1, 25))
    counts = draw.integers(0, 50, capacity + 1) * (draw.random(capacity + 1) < 0.6)
    packed = packing.plan(counts)
    held = Counter()
    for pattern, many in packed:
        assert many > 0 and 0 < sum(pattern) <= capacity
        held.update({n: many * k for n, k in Counter(pattern).items()})
    assert held == Counter({n: int(c) for n, c in enumerate(counts) if n and c})


def test_patterns_fill_nearly_every_sequence():
    counts = np.random.default_rng(1).integers(0, 400, 257)
    counts[129:] //= 4
    least = -(-(counts * np.arange(257)).sum() // 256)
    assert sum(many for _, many in packing.plan(counts)) <= 1.002 * least


def test_sequences_have_no_gaps_and_a_common_length_is_dealt_out(spark):
    rows = [(i, 7 if i % 3 == 0 else 1 + i % 10, "own") for i in range(3000)] + [(-1, None, None), (-2, 0, None)]
    out = packing.pack(spark.createDataFrame(rows, "id long, length int, offset string"), capacity=10).collect()
    assert Counter((r.id, r.length) for r in out) == Counter((i, n) for i, n, _ in rows)
    sequences = defaultdict(list)
    for r in out:
        assert (r.sequence_id is None) == (not r.length)
        if r.length:
            sequences[r.sequence_id].append((r.offset, r.length))
    for held in map(sorted, sequences.values()):
        assert [o for o, _ in held] == np.cumsum([0, *(n for _, n in held)])[:-1].tolist() and sum(n for _, n in held) <= 10
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(11,)], "length int"), capacity=10)


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    longer, shorter = (a, b) if len(a) > len(b) else (b, a)
    return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("share_words", [20_000, 15])
def test_near_words_match_brute_force(spark, share_words):
    draw = random.Random(5)
    known = sorted({"".join(draw.choice("abé") for _ in range(draw.randint(2, 9))) for _ in range(250)})
    table = spark.createDataFrame([(w,) for w in [*known, known[0], None, "", "a"]], "word string")
    found = [tuple(r) for r in spelling.near_words(table, share_words=share_words).collect()]
    assert sorted(found) == [(a, b) for a in known for b in known if one_apart(a, b)]


def test_variants_lead_to_their_root(spark):
    counts = {"reference": 130, "referense": 26, "refarense": 5, "refrence": 26, "another": 4, "lonely": 5, "short": 50}
    found = spark.createDataFrame([(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1)], "word string, n int")
    rows = {r.word: tuple(r)[1:] for r in spelling.group_variants(found).collect()}
    assert rows == {
        "reference": (None, "reference", 130, 2, None), "referense": ("reference", "reference", 26, 2, 130), "refrence": ("reference", "reference", 26, 1, 130),
        "refarense": ("referense", "reference", 5, 1, 26), "lonely": (None, "lonely", 5, 0, None)}
    assert spelling.group_variants(found.limit(0)).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Hello, HÉLLO-world x2y ÿess", "own"), (2, None, None), (3, "", None)], "doc_id long, text string, word string")
    assert [tuple(r) for r in spelling.words(docs, least_letters=4).collect()] == [(1, "hello"), (1, "hÉllo"), (1, "world"), (1, "ÿess")]


@pytest.mark.parametrize("unit", [None, r"\w+\W*"])
def test_rearranged_texts_are_restored(spark, odd_docs, no_docs, unit):
    more = spark.createDataFrame([(i, f"döc {i} ends 😀" * (i % 5), None, None) for i in range(100, 400)], DOCS)
    docs = odd_docs.unionByName(more)
    out = infilling.rearrange(docs, unit=unit).withColumn("back", infilling.restore(F.col("output"), F.col("form"))).collect()
    assert len(out) == docs.count() and {r.form for r in out} == {"plain", "psm", "spm"}
    for r in out:
        text = r.text or ""
        assert r.back == text and (r.n == len(text) or unit)
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None
        else:
            cut = r.prefix_chars + r.middle_chars
            parts = {"P": text[:r.prefix_chars], "M": text[r.prefix_chars:cut], "S": text[cut:]}
            assert r.output == "".join(f"<{p}>{parts[p]}" for p in ("SPM" if r.form == "spm" else "PSM"))
    assert infilling.rearrange(no_docs).count() == 0


def test_rank_index_is_exact_and_short():
    draw = np.random.default_rng(0)
    for jump in (4, 1000):
        offsets = np.concatenate([[0], np.cumsum(draw.choice([1, 1, 1, 2, jump], 5000))])
        index = infilling.RankIndex(offsets)
        assert (index.offset(np.arange(len(offsets))) == offsets).all()
    assert len(infilling.RankIndex(np.arange(10**6)).first) == 1
