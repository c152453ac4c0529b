"""Decoding the assistant's and the graph endpoint's logged replies.

Both are JSON documents stored as text.  Envelopes are parsed strictly with Spark's JSON reader
against declared schemas.  That reader writes numbers anew and sorts the keys of objects, so
graph replies, whose values keep their text, are decoded in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.functions.json_text import json_object, json_text, read_json

# The parts of a chat-completion reply that are used: the first choice's content.
REPLY_FIELDS = "choices: array<struct<message: struct<content: variant>>>"
# The envelope the assistant is asked to answer with.
ENVELOPE_FIELDS = "target: string, query: string, explanation: string"


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """response_id, ok, target, query, explanation.

    The envelope is the JSON object in the first choice's content, from its
    first '{' to its last '}', so prose around it is ignored.  Absent fields
    give ''; replies that cannot be decoded give ok = false and NULL fields.
    """
    reply = json_object(F.col("body"), REPLY_FIELDS)
    given = F.get(reply["choices"], F.lit(0))["message"]["content"]
    content = F.when(F.schema_of_variant(given) == "STRING", given.cast("string"))
    envelope_text = F.regexp_extract(content, r"(?s)(\{.*\})", 1)
    envelope = json_object(envelope_text, ENVELOPE_FIELDS)
    df = responses.select("response_id", envelope.alias("__env"))
    ok = F.col("__env").isNotNull()
    fields = [F.when(ok, F.coalesce(F.col(f"__env.{f}"), F.lit(""))).alias(f)
              for f in ("target", "query", "explanation")]
    return df.select("response_id", ok.alias("ok"), *fields)


def _values(body: str | None) -> Iterator[tuple[int, int, str | None, str | None]]:
    """(block, row, column name, value) of every value of a graph reply."""
    reply = read_json(body)
    if not isinstance(reply, dict) or reply.get("errors"):
        return
    for i, block in enumerate(_items(reply, "results")):
        columns = _items(block, "columns")
        for j, entry in enumerate(_items(block, "data")):
            for name, value in zip(columns, _items(entry, "row"), strict=False):
                yield i, j, json_text(name), json_text(value)


def _items(value: object, name: str) -> list:
    found = value.get(name) if isinstance(value, dict) else None
    return found if isinstance(found, list) else []


def _valid_text(text: str | None) -> str | None:
    """The text with halves of characters, which escapes can name, replaced by question marks."""
    return text if text is None or text.isascii() else text.encode("utf-8", "replace").decode()


def flatten_graph_results(responses: DataFrame) -> DataFrame:
    """One row per returned value: response_id, result_index, row_index, column_name, value.

    Values are text: strings as they are, numbers as they are written, lists and objects as
    compact JSON in their own order, JSON null as NULL.  Replies with errors or without data
    give no rows; row positions beyond the column list are dropped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(r, *v) for r, body in zip(*(c.to_pylist() for c in batch.columns), strict=True) for v in _values(body)]
            ids, blocks, rows, names, values = ([f[i] for f in found] for i in range(5))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(blocks, pa.int32()), pa.array(rows, pa.int32()),
                 pa.array(map(_valid_text, names), pa.string()), pa.array(map(_valid_text, values), pa.string())],
                ["response_id", "result_index", "row_index", "column_name", "value"])

    return responses.select(F.col("response_id").cast("long"), "body").mapInArrow(
        run, "response_id long, result_index int, row_index int, column_name string, value string")
