"""Corpus operators against brute force, exact round trips and held-out rows.

All texts, pages and conversations are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnsentry.llm import bpe, chat, fingerprints, jobs, language, minhash, mixing, neighbours, pages, repeats, token_counts
from txnsentry.llm.templates import TemplateError, compile_template
from txnsentry.operators.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"
ODD_TEXTS = [None, "", " \n", "a", "a b c", "ééé ß 中文 😀 <|endoftext|> don't", "x" * 5000, "word " * 3000, "same text here again and again", "same text here again and again"]


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with ties, a repeated row, missing values and a column that clashes with an output."""
    rows = [(i, t, None, "s" if i % 2 else None, 0, "own") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no key at all but some words", "en", "s", 0, None)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_word_bpe_equals_the_tokenizer_library(odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = jobs.vocabulary(jobs.WORD_VOCABULARY)
    known = Tokenizer.from_file(path)
    for row in bpe.decode(bpe.encode(odd_docs, path), path).collect():
        expected = known.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == known.decode(expected, skip_special_tokens=False)
    assert bpe.encode(no_docs, path).count() == 0


def test_decoding_takes_null_empty_and_many_lists(spark):
    path = jobs.vocabulary(jobs.WORD_VOCABULARY)
    tokens = bpe.token_texts(bpe.read_definition(path))
    lists = {i: None if i % 7 == 0 else [(i * j) % len(tokens) for j in range(i % 5)] for i in range(2 * bpe.PART + 3)}
    rows = spark.createDataFrame(list(lists.items()), "n int, ids array<int>").coalesce(1)
    found = {r.n: r.decoded for r in bpe.decode(rows, path).collect()}
    assert found == {n: " ".join(tokens[i] for i in ids or []) for n, ids in lists.items()}


def test_long_words_merge_quickly_and_exactly():
    from tokenizers import Tokenizer

    path, draw = jobs.vocabulary(jobs.WORD_VOCABULARY), random.Random(2)
    own, known = bpe.WordBpe(bpe.read_definition(path)), Tokenizer.from_file(path)
    for letters in ("abcdefghijklmnopqrstuvwxyz", "aab", "é中a"):
        word = "".join(draw.choices(letters, k=50_000))
        started = time.process_time()
        assert own.merge(word) == known.encode(word, add_special_tokens=False).ids
        assert time.process_time() - started < 10


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_tokens_add_up(odd_docs, rule):
    path = jobs.vocabulary(jobs.BYTE_VOCABULARY)
    with open(path, "rb") as file:
        encoding = token_counts.load_encoding(file.read())
    docs = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    rows = token_counts.count_tokens(docs, path, rule=rule).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()
    assert {r.doc_id: round(r.n, 6) for r in rows} == {i: len(encoding.encode_ordinary(t or "")) for i, t in enumerate(ODD_TEXTS)}


def test_tokens_that_cross_a_boundary_follow_the_rule():
    starts, ends = np.array([0, 4]), np.array([4, 6])
    sections = np.array([[0, 3], [3, 6]])
    counts = [token_counts.attribute(starts, ends, sections, rule).tolist() for rule in token_counts.RULES]
    assert counts == [[1, 1], [0, 2], [0.75, 1.25]]


def test_main_text_leaves_page_furniture_out():
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>Fish &amp; chips</h1><p>One <b>two</b>\n three.<br>Four."
            "<div class='ad'>Buy now</div><p>Five six seven.</article><section id='comments'>First!</section><footer>&copy; us</footer>")
    assert pages.main_text(page, {}) == "Fish & chips\nOne two three. Four.\nFive six seven."
    assert pages.main_text("", {}) == pages.main_text("<nav>a b</nav>", {}) == ""


@pytest.mark.parametrize("page,text", [
    ("<div class='content has-sidebar'><article><p>One two.</article><div class='sidebar'>Ad</div></div>", "One two."),
    ("<div class='no-sidebar'><p>One two.</div>", "One two."),
    ("<form id='page'><div class='sidebar-layout'><p>Top<main><p>One two.</main></div></form>", "One two."),
    ("<div class='sidebar-layout'><article><p>One two.</article><div id='comments'><article>First!</article></div></div>", "One two."),
    ("<div><p>One two.</div><div id='comments'><article class='comment-body'>First!</article></div>", "One two."),
    ("<article><div class='entry-header'><h1 id='share'>Title</h1></div><p>One.<section id='related-work'><h2>Related work</h2><p>Two."
     "</section><section id='comments'>First!</section></article>", "Title\nOne.\nRelated work\nTwo."),
    ("<article><p class=\"a\"\">One two.</p><p>Three.</article>", "One two.\nThree."),
    ("<article><p>One <img alt=it's> two.</p><p>It's three.</article>", "One two.\nIt's three."),
    ("<article><p title='a>b'>One.<p title=\"x>One two.</article>", "One.\nOne two."),
    ("<article><div class='social-history'>One.</div><p class='menu-prices'>Two.<div class='notice-board'>Three.</div>"
     "<blockquote class='social'>Four.</blockquote><div class='share-buttons'>Share</div><div class='newsletter-box'>Join</div></article>",
     "One.\nTwo.\nThree.\nFour."),
    ("<article><p>One <button>Copy</button> two.</article>", "One two."),
])
def test_main_text_survives_marked_wrappers(page, text):
    assert pages.main_text(page, {}) == text


def test_short_blocks_at_the_ends_of_an_article_stay():
    weights = {(pages.WORD, "div"): 0.1, (pages.WORD, "p"): 5.0}
    page = "<div>Menu</div><article><div>Intro</div><p>One two three.</p><div>End</div></article><div>Foot</div>"
    assert pages.main_text(page, weights) == "Intro\nOne two three.\nEnd"
    assert pages.main_text("<div>a</div><p>One two three.</p>", weights) == "One two three."


def test_page_weights_come_from_marked_pages(spark):
    rows = spark.createDataFrame([(1, "<div>x y</div><article><p>a b c</p></article>"), (2, None), (3, "<p>plain text")], "page_id long, html string")
    weights = pages.fit_weights(rows)
    assert weights[pages.WORD, "p"] > weights[pages.WORD, "div"] > 0 > weights[pages.TAG, "div"]
    assert [r.text for r in pages.extract(rows, weights).orderBy("page_id").collect()] == ["a b c", "", "plain text"]


def test_mix_reaches_targets(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 50), "abc"[i % 7 % 3]) for i in range(3000)], "doc_id long, text string, source string")
    mixed = mixing.mix(docs, shard_words=10_000)
    taken = mixed.groupBy("source", "target").agg(F.sum(F.col("size") * F.size("shards")).alias("taken"), F.max(F.size("shards")).alias("most")).collect()
    assert len(taken) == 3 and all(abs(r.taken - r.target) <= 50 and r.most <= 2 for r in taken)
    assert sorted(mixed.collect()) == sorted(mixing.mix(docs, shard_words=10_000).collect())
    laid = mixing.lay_out(mixed)
    sizes = [r["count"] for r in laid.groupBy("shard").count().collect()]
    assert len(sizes) == 12 and max(sizes) < 2 * min(sizes)
    assert mixing.mix(odd_docs).count() == odd_docs.count() and mixing.mix(no_docs).count() == 0


@pytest.mark.parametrize("long", [64_000, 45_000])
def test_mix_fills_the_target_around_a_dominant_document(spark, long):
    docs = spark.createDataFrame([(i, "w " * (long if i == 639 else 100), "a") for i in range(641)], "doc_id long, text string, source string")
    row = mixing.mix(docs, share=0.4).groupBy("target").agg(F.sum(F.col("size") * F.size("shards")).alias("taken")).first()
    assert row.target - 200 < row.taken <= row.target + 1


def test_targets_share_the_excess_again():
    assert mixing.target_sizes([100, 100, 0, 1000], [5, 2, 1, 5], 1.5, 2).tolist() == [200, 200, 0, 1400]


def test_splitting_tree_keeps_quotas():
    parts = mixing.split_quotas([1000, 10, 0], 7, 1)
    assert parts.sum(axis=0).tolist() == [1000, 10, 0] and np.ptp(parts.sum(axis=1)) <= 1


def removed_by_hand(texts: list[tuple[int, bytes]], span: int) -> dict[int, bytes]:
    first: dict[bytes, int] = {}
    for key, text in sorted(texts):
        for i in range(len(text) - span + 1):
            first.setdefault(text[i:i + span], key)
    kept = {}
    for key, text in texts:
        gone = {j for i in range(len(text) - span + 1) if first[text[i:i + span]] < key for j in range(i, i + span)}
        kept[key] = bytes(b for j, b in enumerate(text) if j not in gone)
    return kept


def test_repeated_passages_match_brute_force(spark, odd_docs, no_docs, monkeypatch):
    shared = [words(i, 25) for i in range(4)]
    texts = [(i, f"{words(100 + i, i % 30)} {shared[i % 4][i % 11:]}{shared[(i + 1) % 4]} {words(200 + i, 5)}") for i in range(60)]
    texts += [(90, "é" * 300), (91, "ab" * 200 + "é" * 100), (92, None), (93, "short")]
    expected = removed_by_hand([(i, (t or "").encode()) for i, t in texts], 50)
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    found = repeats.remove_repeats(docs, bucket_bytes=4000).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    assert all(r.n_bytes - r.n_removed == len(r.kept) and r.n_removed == sum(s.end - s.start for s in r.spans) for r in found)
    odd = repeats.remove_repeats(odd_docs).collect()
    assert len(odd) == odd_docs.count() and all(r.n_removed == 0 for r in odd if r.doc_id is None)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_text_around_a_common_line_is_dealt_out(spark, monkeypatch):
    line, groups, compare = words(1, 30), [], repeats.compare_stretches

    def watch(cut, *rest):
        groups.extend(r["count"] for r in cut.groupBy("anchor").count().collect())
        return compare(cut, *rest)

    monkeypatch.setattr(repeats, "compare_stretches", watch)
    texts = [(i, f"{words(100 + i, 12)} {line} {words(900 + i, 12)}") for i in range(400)]
    found = repeats.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string").repartition(4), bucket_bytes=50_000).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == removed_by_hand([(i, t.encode()) for i, t in texts], 50)
    assert max(groups) <= 50


def test_language_of_held_out_and_mixed_texts(spark, odd_docs, no_docs):
    draw, parts = random.Random(1), {"en": ["the", "and", "thing", "other", "with"], "de": ["der", "schach", "und", "zwischen", "ich"]}
    text = {x: [" ".join(draw.choices(p, k=30)) for _ in range(40)] for x, p in parts.items()}
    train = spark.createDataFrame([(t, x) for x in parts for t in text[x][:30]] + [(None, "en"), ("x", None)], "text string, lang string")
    model = language.fit(train)
    test = spark.createDataFrame([(t, x) for x in parts for t in text[x][30:]], "text string, lang string")
    assert language.identify(test, model).where("lang_pred != lang OR score < 0.9").count() == 0
    mixture = language.identify(spark.createDataFrame([(text["en"][0] + " " + text["de"][0],)], "text string"), model).first().languages
    assert set(mixture) == {"en", "de"} and all(0.4 < share < 0.6 for share in mixture.values())
    odd = {r.doc_id: r for r in language.identify(odd_docs, model).collect()}
    assert all((odd[i].lang_pred, odd[i].score) == ("und", 0) for i in range(3))
    assert language.identify(odd_docs, language.fit(no_docs)).where("lang_pred != 'und'").count() == 0


def test_conversations_read_back_exactly(spark):
    texts = [r"\### Assistant: </turn> ok", "<turn>\\<text>", "", None, "a\n</turn>\n<turn>", "\\", "plain é"]
    rows = [(c, t, ["user", "assistant", None][(c + t) % 3], texts[(c * 3 + t) % 7]) for c in range(7) for t in range(5)]
    turns = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn int, role string, text string")
    for row in chat.read_back(chat.format_conversations(turns)).collect():
        expected = sorted((t, r or "", x or "") for c, t, r, x in [*rows, rows[0]] if c == row.conv_id)
        assert [(t.role, t.text) for t in row.turns] == [(r, x) for _, r, x in expected]
        assert row.learned == "".join(x for _, r, x in expected if r == "assistant")


def test_templates_fold_constants_and_stay_in_their_sandbox():
    render = compile_template("{% if 1 == 2 %}no{% elif a.b[0] == 'x' and not c %}{{ 'y' + \"z\" }}{% else %}other{% endif %}{% for i in a.b %}{{ i }}{{ loop.last }}{% endfor %}")
    assert render({"a": {"b": ["x"]}})[0] == "yzxTrue"
    assert compile_template("{{ a.__class__ }}")({"a": "text"})[0] == ""
    for broken in ("{% if a %}", "{{ a b }}", "{{ ( a }}", "{% unknown %}", "{{ a | missing }}"):
        with pytest.raises(TemplateError):
            compile_template(broken)


def test_fingerprints_compare_and_locate_edits(spark):
    lines = [words(i, 20) for i in range(6)]
    rows = [("\n".join(lines), "\n".join([*lines[:3], "edited", *lines[4:]])), ("", None), ("a\n\nb", "a\n \nb")]
    docs = spark.createDataFrame(rows, "a string, b string").withColumns({x + "p": fingerprints.fingerprint(F.col(x)) for x in "ab"})
    out = docs.select(fingerprints.likeness(F.col("ap"), F.col("bp")).alias("near"), fingerprints.changed_paragraphs(F.col("ap"), F.col("bp")).alias("changed"),
                      (F.col("ap.root") == F.col("bp.root")).alias("same")).collect()
    assert out[0].changed == [3] and 0.7 < out[0].near < 1
    assert [r.same for r in out] == [False, True, False]


@pytest.mark.parametrize("factor,least", [(1.0, 1.0), (1.3, 0.9)])
def test_nearest_match_brute_force(spark, factor, least):
    draw = np.random.default_rng(3)
    vectors = np.round(draw.normal(size=(3000, 6)), 2)
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 6), (5002, [float("nan")] * 6), (0, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list[int]] = {}
    for r in neighbours.nearest(table, table.where("vec_id % 100 = 0"), 20, factor=factor, shard_rows=1200, query_rows=20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 100):
        scores = (vectors * vectors[q]).sum(axis=1)
        expected = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        hits += len(set(expected) & set(found[q]))
        assert factor > 1 or found[q] == expected
    assert hits >= least * 600


def test_nearest_settle_ties_by_exact_scores(spark):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-3, 4, size=(2000, 4)) * 0.1
    vectors = vectors[(vectors != 0).any(axis=1)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000 + i, [0.1 * i, 0.2]) for i in range(1, 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list[tuple[int, float]]] = {}
    for r in neighbours.nearest(table, table.where("vec_id % 25 = 0 OR vec_id = 9001"), 20, shard_rows=700).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert [i for i, _ in found.pop(9001)] == [9003, 9002]
    for q, best in found.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        expected = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:20]
        assert best == [(i, scores[i]) for i in expected]
    assert nearest_of_none(spark) == 0


def nearest_of_none(spark) -> int:
    table = spark.createDataFrame([], "vec_id long, embedding array<double>")
    return neighbours.nearest(table, table).count()


def test_darts_estimate_weighted_similarity():
    draw = np.random.default_rng(0)
    elements, weights = draw.integers(1, 2**62, 400).astype(np.uint64), draw.uniform(0.3, 6, 400)
    a, b = np.arange(300), np.arange(60, 400)
    signs = minhash.dart_signatures(elements[np.r_[a, b]], weights[np.r_[a, b]], np.r_[np.zeros(300, int), np.ones(340, int)], 2, 4000)
    assert abs((signs[0] == signs[1]).mean() - weights[60:300].sum() / weights.sum()) < 0.04


def test_near_duplicates_find_planted_copies(spark, odd_docs, no_docs):
    base = [words(i, 120).split() for i in range(12)]
    rows = [(i, " ".join(w)) for i, w in enumerate(base)]
    rows += [(100 + i, " ".join([*w[:60], "changed", *w[61:]])) for i, w in enumerate(base[:6])] + [(200, rows[3][1]), (300, " ".join(base[7][:60] + base[8][60:]))]
    found = {r.doc_id: r.class_id for r in minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i - 100 if 100 <= i < 106 else 3 if i == 200 else i for i, _ in rows}
    odd = minhash.near_duplicates(odd_docs).collect()
    assert len(odd) == odd_docs.count() and {r.doc_id: r.class_id for r in odd}[9] == 8
    assert minhash.near_duplicates(no_docs).count() == 0


def test_near_duplicates_around_a_widespread_template_match_all_pairs(spark):
    draw, template = random.Random(7), words(1, 200).split()

    def altered(text: list[str], n: int) -> list[str]:
        text = list(text)
        for i in draw.sample(range(len(text)), n):
            text[i] = f"new{draw.randrange(10**9)}"
        return text

    texts = [template, *(altered(template, 2) for _ in range(80))]
    for _ in range(60):  # pairs that are alike, but neither is to the template
        first = altered(template, 6)
        texts += [first, altered(first, 3)]
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in minhash.near_duplicates(docs).collect()}
    assert len(set(root)) > 20
    assert found == dict(enumerate(root))


def reworded(draw: random.Random, text: list[str], places: range, n: int) -> list[str]:
    text = list(text)
    for i in draw.sample(places, n):
        text[i] = f"new{draw.randrange(10**9)}"
    return text


def test_texts_of_one_band_keep_links_through_a_text_that_is_like_its_leader(spark):
    draw, template = random.Random(3), words(1, 200).split()
    texts = [template, *(reworded(draw, template, range(200), 1) for _ in range(40))]
    for _ in range(30):  # the second text is alike to the first only, which is alike to the template
        first = reworded(draw, template, range(0, 100), 3)
        texts += [first, reworded(draw, first, range(100, 200), 3)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    links = minhash.similar_texts(docs, docs.select(F.col("doc_id").alias("id"), F.array(F.lit(1)).alias("bands")))
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(i, 0) for i in range(len(texts))}


def test_texts_that_differ_too_much_from_a_shared_template_are_not_paired(spark):
    draw, template = random.Random(5), words(1, 200).split()
    texts = [" ".join(reworded(draw, template, range(i % 5, 200, 5), 8)) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = minhash.run_sets(docs, docs.select(F.col("doc_id").alias("id"))).withColumn("class", F.col("id"))
    assert minhash.rare_run_pairs(sets).count() == 0


def test_pipeline_stages_keep_the_columns(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = jobs.table(spark, folder, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert docs.columns == columns and docs.count() > 0, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).where("size(ids) = 0").count() == 0
