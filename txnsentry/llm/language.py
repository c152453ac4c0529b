"""Language identification by inferring each document's mixture of languages.

Every word has a likelihood under each language, from letter trigrams counted on labelled
documents.  Expectation-maximisation fits the languages' proportions for each document; of
the nested sets of its strongest languages, the one with the best penalised likelihood stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 16
UNKNOWN = "und"
# Texts judged together, and letters whose likelihoods are held at once.
PART, LETTERS = 100, 1 << 18
LETTER = regex.compile(r"\p{L}")
# ASCII characters other than letters part words; bytes of other characters count as letters.
CODES = np.array([b if b >= 128 or chr(b).isalpha() else 0 for b in range(256)], np.uint32)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bucket of every letter, number of its word, and the document of each word."""
    raw = [b" " + t.lower().encode() + b" " for t in texts]
    codes = CODES[np.frombuffer(b"".join(raw), np.uint8)]
    at = np.flatnonzero(codes)
    grams = codes[at - 1] << 16 | codes[at] << 8 | codes[at + 1]
    buckets = (grams * np.uint32(2654435761)) >> np.uint32(16)
    word = np.cumsum(codes[at - 1] == 0) - 1
    starts = at[codes[at - 1] == 0]
    doc = np.searchsorted(np.cumsum([len(r) for r in raw]), starts, "right")
    return buckets, word, doc


def fit(docs: DataFrame, *, text: str = "text", lang: str = "lang", bound: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Learn the languages and their log-likelihood of each trigram bucket.

    ``docs`` holds the labelled documents.  About ``bound`` of them are used, picked by a
    hash of the text; all of them if there are fewer.  Rows without a label or text are left out.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    n = labelled.count()
    if n > bound:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * bound / n))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_pylist()
            for name in set(langs):
                buckets, _, _ = trigrams([t for t, x in zip(texts, langs, strict=True) if x == name])
                totals[name] = totals.get(name, 0) + np.bincount(buckets, minlength=BUCKETS)
        for name, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], ["lang", "bucket", "n"])

    rows = (labelled.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("counts")).orderBy("lang").collect())
    table = np.full((BUCKETS, len(rows)), 0.1, np.float32)
    for i, row in enumerate(rows):
        table[row.buckets, i] += row.counts
    return [r.lang for r in rows], np.log(table / table.sum(axis=0))


def proportions(likelihood: np.ndarray, doc: np.ndarray, n_docs: int, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over words: each document's shares of the allowed languages, and its log-likelihood."""
    shares = allowed / np.maximum(allowed.sum(axis=1, keepdims=True), 1)
    starts = np.flatnonzero(np.diff(doc, prepend=-1))
    present, words = doc[starts], np.diff(np.append(starts, len(doc)))[:, None]
    for _ in range(rounds):
        joint = likelihood * shares[doc]
        joint /= np.maximum(joint.sum(axis=1, keepdims=True), 1e-30)
        shares[present] = np.add.reduceat(joint, starts) / words
    total = np.zeros(n_docs)
    total[present] = np.add.reduceat(np.log(np.maximum((likelihood * shares[doc]).sum(axis=1), 1e-30)), starts)
    return shares, total


def word_likelihoods(table: np.ndarray, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums over the letters of each word, a bounded number of letters at a time."""
    cuts = np.unique([*np.searchsorted(starts, np.arange(0, len(buckets), LETTERS)), len(starts)])
    ends = np.append(starts, len(buckets))
    return np.concatenate([np.add.reduceat(table[buckets[ends[a]:ends[b]]], starts[a:b] - starts[a]) for a, b in zip(cuts, cuts[1:], strict=False)])


def infer(texts: list[str], table: np.ndarray, most: int = 3, rounds: int = 6) -> np.ndarray:
    """Each document's language shares; a row of zeros if it has no letters.

    Sets of the 1 to ``most`` strongest languages compete; each language beyond the first
    costs half the logarithm of the number of words.
    """
    out = np.zeros((len(texts), table.shape[1]), np.float32)
    buckets, word, doc = trigrams(texts)
    if not len(word) or not table.shape[1]:
        return out
    likelihood = word_likelihoods(table, buckets, np.flatnonzero(np.diff(word, prepend=-1)))
    likelihood = np.exp(likelihood - likelihood.max(axis=1, keepdims=True))
    every = np.ones_like(out)
    out, _ = proportions(likelihood, doc, len(texts), every, rounds)
    rank = np.argsort(np.argsort(-out, axis=1, kind="stable"), axis=1)
    penalty = np.log(np.maximum(np.bincount(doc, minlength=len(texts)), 1)) / 2
    best = np.full(len(texts), -np.inf)
    chosen = np.zeros_like(out)
    for size in range(1, min(most, table.shape[1]) + 1):
        shares, total = proportions(likelihood, doc, len(texts), (rank < size).astype(np.float32), rounds if size > 1 else 0)
        value = total - penalty * (size - 1)
        chosen[value > best] = shares[value > best]
        best = np.maximum(best, value)
    chosen[[not LETTER.search(t) for t in texts]] = 0
    return chosen


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], *, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (that language's share of the words) and ``languages`` (all shares above 0).

    A null text or one without letters is ``und`` with score 0, and so is every text if no
    language was learned.  Ties go to the first language by name.  Columns of these names are replaced.
    """
    names, _ = model
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score", "languages")
    at = kept.columns.index(text)
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("languages", T.MapType(T.StringType(), T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value
        for batch in batches:
            for part in (batch.slice(i, PART) for i in range(0, batch.num_rows, PART)):
                shares = infer([t or "" for t in part.column(at).to_pylist()], table)
                top = shares.argmax(axis=1) if names else np.zeros(len(shares), int)
                score = shares.max(axis=1, initial=0)
                found = [names[i] if s > 0 else UNKNOWN for i, s in zip(top, score, strict=True)]
                mixture = [[(names[i], float(row[i])) for i in np.flatnonzero(row > 0)] for row in shares]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(found, pa.string()), pa.array(np.minimum(score, 1).astype(float)),
                     pa.array(mixture, pa.map_(pa.string(), pa.float64()))], [*part.schema.names, "lang_pred", "score", "languages"])

    return kept.mapInArrow(run, schema)


def held_out(key: Column, folds: int = 5) -> Column:
    """Whether a document is kept out of training: its key's checksum is divisible by ``folds``."""
    return F.crc32(key.cast("string")) % folds == 0
