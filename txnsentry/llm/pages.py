"""Extraction of a page's main text as the best-scoring stretch of its words and tags.

Words score positive and tags negative.  The weights are log-odds of lying in the main text,
counted on pages whose authors marked it with an ``article`` or ``main`` element.  One linear
scan finds the contiguous stretch with the highest sum; menus, adverts, forms and the like
inside it are left out.
"""

from __future__ import annotations

import html as characters
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe)\b(?:.*?</\1[^>]*>|.*)"
    # Quotes only count where a value starts; elsewhere they are part of a name or value, as in browsers.
    r"|<(/?)([a-z][^\s/>]*)((?:[^=>]|=\s*+(?>\"[^\"]*\"|'[^']*'|[^\s>]*))*+)>|<[!?/][^>]*>|<[a-z][^>]*\Z", re.S | re.I)
MAIN = frozenset({"article", "main"})
# Elements that never hold main text, and words in class, id or role that mark others as such.
BOILERPLATE = frozenset({"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "header"})
MARKS = frozenset({
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "complementary", "contentinfo"})
# Labels such as has-sidebar tell what else is on the page; a header inside the main text holds its title.
LAYOUT = frozenset({"has", "no", "with", "without"})
TITLES = frozenset({"header", "masthead"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Elements of a text that a label doesn't turn into furniture, and words that only say what kind of box a label names.
# Inside the main text a label with any other word, such as social-history, names a subject.
TEXTUAL = HEADINGS | {"blockquote", "figure", "pre", "table"}
BOXES = frozenset({
    "area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "form", "group", "inner", "item", "items", "large",
    "left", "link", "links", "list", "outer", "panel", "post", "posts", "right", "section", "slot", "small", "top", "unit", "widget", "wrap", "wrapper"})
# Furniture that can stand inside a sentence.
INSERTED = frozenset({"button", "select", "svg"})
# Furniture that holds articles of its own, such as comments and teasers.
OTHERS = frozenset({
    "nav", "footer", "aside", "header", "menu", "dialog", "ad", "ads", "advert", "advertisement", "comment", "comments", "promo",
    "related", "respond", "sponsor", "sponsored"})
INLINE = frozenset({
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s",
    "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"})
EMPTY = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"})
SELF_ENDING = frozenset({"p", "li", "dt", "dd", "tr", "td", "th", "option"})
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
LEAST_TAG = -0.1
WORD, TAG, SKIPPED = "word", "tag", "skipped"


def furniture(name: str, attributes: str, in_main: bool) -> set[str]:
    """What marks an element as page furniture: its name, or words of its class, id or role.

    Inside the main text headings never are, and an id made from a title, such as
    related-work, marks nothing.
    """
    if name in BOILERPLATE:
        return set() if name == "header" and in_main else {name}
    if not attributes or name in ("html", "body") or name in MAIN or (in_main and name in TEXTUAL):
        return set()
    found = set()
    for kind, *value in NAMED.findall(attributes):
        for label in "".join(value).lower().split():
            words = [w for w in re.split(r"[^a-z]+", label) if w]
            known = MARKS if kind.lower() == "id" else MARKS | BOXES
            if LAYOUT.isdisjoint(words[:1]) and not (in_main and not known.issuperset(words)):
                found |= MARKS.intersection(words)
    return found - TITLES if in_main else found


def tokens(html: str) -> list[tuple[str, str, str, bool]]:
    """(kind, element, text, inside an ``article`` or ``main`` element) of each text and tag in page order.

    Furniture is skipped with all it holds, unless the page's main element lies in it.
    """
    found, open_, hidden = scan(html)
    for wanted in ("main", "article"):
        if wanted in hidden and wanted not in open_ and (wanted == "main" or not open_):
            return scan(html, wanted)[0]
    return found


def scan(html: str, wanted: str = "") -> tuple[list[tuple[str, str, str, bool]], set[str], set[str]]:
    """The tokens, and which of ``article`` and ``main`` were met outside and inside furniture.

    Furniture around the first ``wanted`` element is entered.
    """
    found, open_, hidden = [], set(), set()
    matches, entered = list(MARKUP.finditer(html)), set()
    at, skipping, depth, main, block, i, first, marks = 0, "", 0, 0, "body", -1, 0, set()
    while (i := i + 1) < len(matches):
        match = matches[i]
        if not skipping and match.start() > at:
            found.append((WORD, block, html[at:match.start()], main > 0))
        at = match.end()
        name, closing = (match[3] or "").lower(), bool(match[2])
        if not name:
            continue
        if skipping:
            if name in MAIN and not closing and not main and (name == "main" or OTHERS.isdisjoint(marks | furniture("div", match[4], False))):
                hidden.add(name)
                if name == wanted and wanted not in open_:
                    found.pop()
                    entered.add(first)
                    i, at, skipping = first - 1, matches[first].start(), ""
                    continue
            if name == skipping:
                depth += -1 if closing or name in SELF_ENDING else 1
                skipping = skipping if depth > 0 else ""
            continue
        if not closing and name not in EMPTY and i not in entered and (marks := furniture(name, match[4], main > 0)):
            skipping, depth, first = name, 1, i
            found.append((SKIPPED, name, "", main > 0))
            continue
        if name in MAIN:
            main = max(0, main + (-1 if closing else 1))
            open_.add(name)
        if name not in INLINE and name not in EMPTY:
            block = "body" if closing else name
        found.append((TAG, name, "", main > 0))
    if not skipping and at < len(html):
        found.append((WORD, block, html[at:], main > 0))
    return found, open_, hidden


def fit_weights(pages: DataFrame, *, html: str = "html", bound: int = 2_000) -> dict[tuple[str, str], float]:
    """Weights of words by their element and of tags by name, from about ``bound`` marked pages.

    The pages are picked by a hash; all are used if there are fewer.  Without any, words
    weigh 1 and tags -1 (see ``best_stretch``).
    """
    n = pages.count()
    if n > bound:
        pages = pages.where(F.pmod(F.xxhash64(html), F.lit(1_000_000)) < int(1_000_000 * bound / n))
    marked = pages.where(F.col(html).rlike("(?i)<(article|main)[ >]")).select(F.col(html).alias("html"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0])
        for frame in frames:
            for page in frame["html"]:
                for kind, name, text, inside in tokens(page):
                    if name.isalnum() and len(name) <= 12:
                        seen[kind, name][inside] += len(text.split()) if kind == WORD else 1
        yield pd.DataFrame([(k, n, a, b) for (k, n), (a, b) in seen.items()], columns=["kind", "name", "outside", "inside"])

    rows = (marked.mapInPandas(count, "kind string, name string, outside long, inside long").groupBy("kind", "name")
            .agg(F.sum("outside").alias("outside"), F.sum("inside").alias("inside")).orderBy(F.desc(F.col("outside") + F.col("inside")), "kind", "name")
            .limit(500).collect())
    weights = {}
    for row in rows:
        odds = math.log((row.inside + 1) / (row.outside + 1))
        weights[row.kind, row.name] = max(odds, 0.1) if row.kind == WORD else min(odds, LEAST_TAG)
    return weights


def best_stretch(html: str, weights: dict[tuple[str, str], float]) -> list[tuple[str, str, str, bool]]:
    """The tokens of the highest-scoring contiguous stretch; none if no word scores.

    Words outside the main element of a page that has one count against a stretch, and tags
    inside it cost least.  A stretch that reaches into a main element takes in all of it, also
    short blocks at its ends.
    """
    found = tokens(html)
    marked = any(inside for *_, inside in found)
    best, first, last, total, start = 0.0, 0, 0, 0.0, 0
    for i, (kind, name, text, inside) in enumerate(found):
        if kind == WORD:
            score = len(text.split()) * weights.get((kind, name), 1.0)
            total += score if inside or not marked else -score
        else:
            total += LEAST_TAG if inside else weights.get((kind, name), -1.0)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i + 1
    while 0 < first < last and found[first][3] and found[first - 1][3]:
        first -= 1
    while first < last < len(found) and found[last - 1][3] and found[last][3]:
        last += 1
    return found[first:last]


def main_text(html: str, weights: dict[tuple[str, str], float]) -> str:
    """The main text: one line per block, with character references decoded and white space reduced to single spaces."""
    blocks, block = [], []
    for kind, name, text, _ in [*best_stretch(html, weights), (TAG, "body", "", False)]:
        if kind == WORD:
            block.append(text)
        elif name == "br":
            block.append(" ")
        elif name not in INLINE and not (kind == SKIPPED and name in INSERTED):
            blocks.append(" ".join(characters.unescape("".join(block)).split()))
            block = []
    return "\n".join(filter(None, blocks))


def extract(pages: DataFrame, weights: dict[tuple[str, str], float], *, html: str = "html", text: str = "text") -> DataFrame:
    """Add each page's main text as column ``text``; empty for null, empty or wordless pages."""
    kept = pages.drop(text)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(**{text: [main_text(page or "", weights) for page in frame[html]]})

    return kept.mapInPandas(run, f"{fields}, `{text}` string")
