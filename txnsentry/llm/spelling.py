"""Grouping of spelling variants: words that differ by one letter from a far more frequent one.

Two words that differ by one inserted, deleted or replaced letter share the first or the last
half of the shorter exactly.  The vocabulary is dealt out by such halves, forwards and
backwards.  Each share is indexed by the ranks of its suffixes: a half is matched exactly as an
interval of ranks, which is then extended over the other half with one error allowed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsentry.session import materialize

# Latin letters, with the signs that lie between the accented ones.
LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS, LEAST_COUNT, RATIO = 6, 5, 5
# Words indexed together, and words looked up at once.
SHARE_WORDS, BLOCK = 20_000, 5_000
States = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def words(docs: DataFrame, *, text: str = "text", word: str = "word", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """One row per run of at least so many letters in a text, as column ``word``; A to Z are lower-cased.

    The text's column goes, the others stay.  Texts that are null or have no such run give no rows.
    """
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[{LETTERS}]{{{least_letters},}}"), 0)
    return docs.select(*(c for c in docs.columns if c not in (text, word)), F.explode(runs).alias(word))


class SuffixRanks:
    """Finds words by intervals of suffix ranks over a list of distinct words joined by delimiters.

    An interval holds the suffixes that start with what was matched so far; a match grows to the left.
    """

    def __init__(self, known: list[str]):
        text = np.frombuffer("".join(w + "\0" for w in known).encode("utf-32-le"), "<u4")
        self.letters, text = np.unique(text, return_inverse=True)
        rank, width, distinct = text.astype(np.int64), 1, 0
        while distinct < len(text):
            values, rank = np.unique(rank * len(text) + np.roll(rank, -width), return_inverse=True)
            width, distinct = 2 * width, len(values)
        suffixes = rank.argsort()
        self.before = text[suffixes - 1]  # the letter before each suffix
        self.sorted = np.sort(self.before * (len(text) + 1) + np.arange(len(text)))
        self.word = np.cumsum(text == 0)[suffixes] % max(len(known), 1)  # the word after a delimiter

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with a letter put before what they match."""
        base = letter * (len(self.before) + 1)
        return np.searchsorted(self.sorted, base + low), np.searchsorted(self.sorted, base + high)

    def near(self, asked: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(asked word, known word) by number, for known words with one error in all but the last half of an asked one.

        A pair can come more than once.
        """
        codes = np.frombuffer("".join(asked).encode("utf-32-le"), "<u4")
        at = np.searchsorted(self.letters, codes)
        known = self.letters[np.minimum(at, len(self.letters) - 1)] == codes
        codes = np.where(known, at, len(self.letters))
        sizes = np.array([len(w) for w in asked])
        starts = np.cumsum(sizes) - sizes
        who, left = np.arange(len(asked)), sizes
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), np.count_nonzero(self.before == 0))
        changed: list[States] = []
        while len(who):
            free = left <= sizes[who] - sizes[who] // 2
            if free.any():
                changed += self._with_error(codes, starts, *(x[free] for x in (who, left, low, high)))
            who, left, low, high = self._match(codes, starts, who, left, low, high)
        who, left, low, high = map(np.concatenate, zip(*changed, strict=True))
        pairs = []
        while len(who):
            done = left == 0
            first, last = self.extend(np.zeros(done.sum(), np.int64), low[done], high[done])
            pairs.append((who[done][first < last], self.word[first[first < last]]))
            who, left, low, high = self._match(codes, starts, who, left, low, high)
        return tuple(map(np.concatenate, zip(*pairs, strict=True)))

    def _match(self, codes: np.ndarray, starts: np.ndarray, who: np.ndarray, left: np.ndarray, low: np.ndarray, high: np.ndarray) -> States:
        """Match the next letter to the left exactly; words without one, or without a match, go."""
        go = left > 0
        who, left = who[go], left[go] - 1
        low, high = self.extend(codes[starts[who] + left], low[go], high[go])
        found = low < high
        return who[found], left[found], low[found], high[found]

    def _with_error(self, codes: np.ndarray, starts: np.ndarray, who: np.ndarray, left: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[States]:
        """The states after one error at this place: a letter less, one more, or another one."""
        more = left > 0
        less = who[more], left[more] - 1, low[more], high[more]
        # The letters that can come next are read from the interval, or all are tried where it is wide.
        wide = high - low > len(self.letters)
        count = np.where(wide, len(self.letters), high - low)
        row = np.repeat(np.arange(len(who)), count)
        step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        letter = np.where(wide[row], step, self.before[np.where(wide[row], 0, low[row] + step)])
        row, letter = np.divmod(np.unique(row * len(self.letters) + letter), len(self.letters))
        row, letter = row[letter > 0], letter[letter > 0]
        first, last = self.extend(letter, low[row], high[row])
        row, letter, first, last = (x[first < last] for x in (row, letter, first, last))
        other = (left[row] > 0) & (codes[np.maximum(starts[who[row]] + left[row] - 1, 0)] != letter)
        return [less, (who[row], left[row], first, last), (who[row][other], left[row][other] - 1, first[other], last[other])]


def last_letters(word: Column, count: Column) -> Column:
    return F.substring(word, F.length(word) - count + 1, count)


def near_words(vocabulary: DataFrame, *, share_words: int = SHARE_WORDS) -> DataFrame:
    """All pairs (word, near) of words that differ by exactly one inserted, deleted or replaced letter, both ways round.

    Words need two letters at least.  Halves that many words share are dealt out further, as a
    grid of known and asked words, so that no task gets more than about ``share_words`` of either.
    """
    distinct = materialize(vocabulary.select("word").where(F.length("word") >= 2).distinct())
    sides = distinct.select(F.explode(F.array(F.struct(F.lit(False).alias("turned"), "word"),
                                              F.struct(F.lit(True).alias("turned"), F.reverse("word").alias("word")))).alias("side")).select("side.*")
    size = F.length("word")
    half = F.floor(size / 2).cast("int")
    # A word's own half, and the halves that words one letter shorter or longer look for.
    roles = F.array_union(F.array(F.struct(half.alias("half"), F.lit(True).alias("asks"))),
                          F.transform(F.array(F.floor((size - 1) / 2), F.floor((size + 1) / 2)),
                                      lambda h: F.struct(h.cast("int").alias("half"), F.lit(False).alias("asks"))))
    rows = (sides.withColumn("role", F.explode(roles)).where("role.half > 0")
            .select("turned", "word", F.col("role.asks").alias("asks"), F.struct("turned", last_letters(F.col("word"), F.col("role.half")).alias("half")).alias("key")))
    common = rows.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > share_words)
    rows = rows.join(common, "key", "left").withColumn("cuts", F.ceil(F.coalesce("n", F.lit(1)) / share_words).cast("int"))
    own = F.pmod(F.xxhash64("word"), F.col("cuts")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    cell = F.when(F.col("asks"), F.struct(F.col("other").alias("a"), F.col("own").alias("b"))).otherwise(F.struct(F.col("own").alias("a"), F.col("other").alias("b")))
    shares = max(1, math.ceil(6 * distinct.count() / share_words))
    dealt = rows.select("turned", "word", "asks", F.pmod(F.xxhash64("key", cell), F.lit(shares)).alias("share"))

    def search(group: pa.Table) -> pa.Table:
        turned = group["turned"][0].as_py()
        asks, every = group["asks"].to_numpy(), group["word"].to_numpy()
        known, asked, found = sorted(set(every[~asks])), every[asks].tolist(), []
        if known:
            index = SuffixRanks(known)
            names = np.array(known, object)
            for block in (asked[i:i + BLOCK] for i in range(0, len(asked), BLOCK)):
                a, b = index.near(block)
                found.append(pa.table({"word": pa.array(np.array(block, object)[a], pa.string()), "near": pa.array(names[b], pa.string())}))
        pairs = pa.concat_tables(found) if found else pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string())})
        return pairs.append_column("turned", pa.array(np.full(len(pairs), turned)))

    pairs = dealt.groupBy("turned", "share").applyInArrow(search, "word string, near string, turned boolean")
    return pairs.select(*(F.when(F.col("turned"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near"))).distinct()


def follow(forms: DataFrame, steps: int) -> DataFrame:
    """(word, root): where up to ``steps`` forms in a row, each the next word's, lead from every word that has one."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    for _ in range(max(steps - 1, 0).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def group_variants(found: DataFrame, *, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """One row per word: word, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``found`` has a row for every occurrence of a word; null, short and rare words are left out.
    A word's form is the most frequent word near it, the first in order among equals, if that
    is at least ``ratio`` (above 1) times as frequent; else it has none.  The root is the last form that forms lead to, or
    the word itself.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    counts = found.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    counts = materialize(counts)
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best"))
    rows = counts.join(best, "word", "left").withColumn("form_n", -F.col("best.rank"))
    rows = materialize(rows.withColumn("known", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))).select(
        "word", F.when(F.col("known"), F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("known"), F.col("form_n")).alias("form_n")))
    most = rows.agg(F.max("n")).first()[0] or 1
    roots = follow(rows.where("form IS NOT NULL"), math.ceil(math.log(most, ratio)))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
