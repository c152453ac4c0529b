"""Token counts of the sections of documents, from one encoding of each whole text.

A text is encoded once.  The character span of every token follows from the tokens' byte
lengths, and the sections' spans are joined to them as intervals.  A stated rule decides
where a token that crosses a boundary counts.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "share")
SECTION = T.StructType([T.StructField("section", T.IntegerType()), T.StructField("start", T.IntegerType()),
                        T.StructField("end", T.IntegerType()), T.StructField("n_tokens", T.DoubleType())])


def load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    """An encoding from a file of base64 tokens and their ranks; no string is a special token."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def paragraphs(text: str) -> list[tuple[int, int]]:
    """Spans of the lines of a text, each with its line break, so that they cover it."""
    ends = [i + 1 for i, c in enumerate(text) if c == "\n"] if "\n" in text else []
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return list(zip([0, *ends], ends, strict=False))


def token_bounds(text: str, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token and the one after its last, from the tokens' byte lengths."""
    ends = np.cumsum(lengths)
    starts = ends - lengths
    if text.isascii():
        return starts, ends
    chars = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)
    return chars[starts] - 1, chars[ends - 1]


def attribute(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section: by a token's ``first`` or ``last`` character, or by the ``share`` of its characters."""
    if rule == "share":
        at = np.interp(sections, np.append(starts, ends[-1]), np.arange(len(starts) + 1))
    else:
        at = np.searchsorted(starts if rule == "first" else ends - 1, sections, "left")
    return at[:, 1] - at[:, 0]


def count_tokens(docs: DataFrame, rank_file: str, *, key: str = "doc_id", text: str = "text", rule: str = "first",
                 sections: Callable[[str], list[tuple[int, int]]] = paragraphs) -> DataFrame:
    """One row per section: the key, section number, character span and token count.

    ``sections`` gives the spans of a text, which may leave gaps.  A null or empty text is
    one empty section with no tokens.  Spans that cover the text add up to its token count.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(rank_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(shared.value)
        width = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])
        for batch in batches:
            rows, spans, counts = [], [], []
            for i, value in enumerate(batch.column(1).to_pylist()):
                value = value or ""
                found = np.array(sections(value), np.int64).reshape(-1, 2)
                ids = encoding.encode_to_numpy(value, disallowed_special=())
                counts.append(attribute(*token_bounds(value, width[ids]), found, rule) if len(ids) else np.zeros(len(found)))
                spans.append(np.column_stack([np.arange(len(found)), found]))
                rows.append(np.full(len(found), i))
            if rows:
                number, start, end = np.concatenate(spans).astype(np.int32).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows))), *map(pa.array, (number, start, end)),
                     pa.array(np.concatenate(counts).astype(float))], [key, *SECTION.names])

    picked = docs.select(key, text)
    return picked.mapInArrow(run, T.StructType([picked.schema[key], *SECTION.fields]))
