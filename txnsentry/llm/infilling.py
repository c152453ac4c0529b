"""Rearranging texts so that a model learns to fill in a missing middle part.

A text is a row of units, such as characters or words, and is cut between units.  Where each
unit ends in the encoded text is a growing function of its number.  That function is stored as
straight segments, each off by no more than a bound, with small corrections that make every
prediction exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Percent of the texts that stay plain, and of the others that start with the suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
MAX_ERROR = 127
RESULT = [("n", T.LongType()), ("form", T.StringType()), ("prefix_chars", T.LongType()), ("middle_chars", T.LongType()), ("output", T.StringType())]


class RankIndex:
    """Offsets of numbered boundaries, as straight segments with a correction of one byte for each boundary."""

    def __init__(self, offsets: np.ndarray, error: int = MAX_ERROR):
        offsets = np.asarray(offsets, np.int64)
        first, slopes, start, reach = [], [], 0, 64
        while start < len(offsets):
            # The slopes that keep every boundary so far within the error narrow down until none is left.
            ahead = offsets[start + 1:start + 1 + reach] - offsets[start]
            steps = np.arange(1, len(ahead) + 1)
            least = np.maximum.accumulate((ahead - error + 1) / steps)
            most = np.minimum.accumulate((ahead + error - 1) / steps)
            fits = int(np.searchsorted(least > most, True))
            if fits == len(ahead) and start + 1 + reach < len(offsets):
                reach *= 4
                continue
            first.append(start)
            slopes.append((least[fits - 1] + most[fits - 1]) / 2 if fits else 0.0)
            start, reach = start + 1 + fits, max(64, fits)
        self.first, self.slopes = np.array(first, np.int64), np.array(slopes)
        self.base = offsets[self.first]
        self.corrections = (offsets - self._predict(np.arange(len(offsets)))).astype(np.int8)

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first, ranks, "right") - 1
        return self.base[segment] + np.rint(self.slopes[segment] * (ranks - self.first[segment])).astype(np.int64)

    def offset(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of the boundaries with the given numbers."""
        return self._predict(ranks) + self.corrections[ranks]


def boundaries(text: str, raw: bytes, unit: re.Pattern | None) -> np.ndarray:
    """Offsets in the encoded text before the first unit and after each; a unit is a character if no pattern is given."""
    chars = np.append(np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80), len(raw))
    return chars if unit is None else chars[[0, *(m.end() for m in unit.finditer(text))]]


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2 to the 32nd that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(docs: DataFrame, *, key: str = "doc_id", text: str = "text", seed: int = 1, unit: str | None = None,
              plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Add ``n`` (units of the text), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    The form is psm (prefix, suffix, middle), spm (suffix first) or plain.  A null text counts
    as empty.  Empty texts, texts that hold a marker and the given percentage of the others stay
    plain, without cuts.  ``unit`` is a pattern whose matches are the units, characters by default; what follows the last
    match belongs to the suffix.  The draws follow from the key, so rows that repeat a key are
    cut by the same draws, and rows without one share theirs.  Columns with the names of added ones are replaced.
    """
    names = [name for name, _ in RESULT]
    kept = docs.drop(*names)
    drawn = kept.withColumn("__draws", F.array(*draws(F.col(key), seed)))
    columns = kept.columns
    at = columns.index(text)
    pattern = None if unit is None else re.compile(unit)

    def one(value: str, first: int, second: int, form: int, order: int) -> tuple:
        raw = value.encode()
        offsets = boundaries(value, raw, pattern)
        n = len(offsets) - 1
        if not value or any(m in value for m in (PREFIX, SUFFIX, MIDDLE)) or form % 100 >= 100 - plain_percent:
            return n, "plain", None, None, value
        a, b = RankIndex(offsets).offset(np.sort([first % (n + 1), second % (n + 1)])).tolist()
        prefix, middle, suffix = raw[:a].decode(), raw[a:b].decode(), raw[b:].decode()
        if order % 100 < suffix_first_percent:
            return n, "spm", len(prefix), len(middle), "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
        return n, "psm", len(prefix), len(middle), "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *own, hashes = batch.columns
            rows = [one(t or "", *d) for t, d in zip(own[at].to_pylist(), hashes.to_pylist(), strict=True)]
            added = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([*own, *added], [*columns, *names])

    return drawn.mapInArrow(run, T.StructType([*kept.schema.fields, *(T.StructField(*f) for f in RESULT)]))


def restore(output: Column, form: Column) -> Column:
    """The exact text that ``rearrange`` was given, from its output and form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
