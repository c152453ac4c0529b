"""Formatting conversations for training with a compiled template, and reading them back.

Turns stand between control strings.  The same strings inside a text are escaped, so that the
formatted text can be split into exactly the turns it was made from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.llm.templates import compile_template

TEMPLATE = ("{% for m in messages %}<turn>{{ m.role | escape }}<text>"
            "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
            "{% else %}{{ m.text | escape }}{% endif %}</turn>\n{% endfor %}")
CONTROL = re.compile(r"\\|<(?=turn>|text>|/turn>)")
TURN = re.compile(r"<turn>((?:[^\\<]|\\.|<(?!text>))*)<text>((?:[^\\<]|\\.|<(?!/turn>))*)</turn>\n", re.S)
SCHEMA = "formatted string, spans array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    """Put a backslash before each backslash and each control string."""
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_conversations(turns: DataFrame, template: str = TEMPLATE, *, key: str = "conv_id") -> DataFrame:
    """One row per conversation: the key, ``formatted`` and ``spans``, the characters a model learns from.

    Rows need ``turn``, ``role`` and ``text``; null roles and texts are empty.  Turns follow
    their number, null first, and rows with the same number their role and text.  Repeated
    rows are repeated turns.  Rows whose key is null make one conversation.
    """
    grouped = turns.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-(2**62))).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("messages"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compile_template(template, {"escape": escape})
        for frame in frames:
            done = [render({"messages": list(messages)}) for messages in frame["messages"]]
            yield pd.DataFrame({key: frame[key], "formatted": [text for text, _ in done],
                                "spans": [[{"start": a, "end": b} for a, b in spans] for _, spans in done]})

    return grouped.mapInPandas(run, f"`{key}` {turns.schema[key].dataType.simpleString()}, {SCHEMA}")


def read_back(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text of each, unescaped) and ``learned``, the unescaped text of the spans."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in formatted.schema.fields)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            turns = [[{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(text)] for text in frame["formatted"]]
            learned = ["".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                       for text, spans in zip(frame["formatted"], frame["spans"], strict=True)]
            yield frame.assign(turns=turns, learned=learned)

    return formatted.mapInPandas(run, f"{fields}, turns array<struct<role:string,text:string>>, learned string")
