"""Strict reading of JSON objects stored as text."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(text: Column, fields: str) -> Column:
    """The text as a struct of ``fields`` (a DDL list), or NULL unless it is exactly one JSON object.

    Spark's reader stops after the first value and takes single quotes.  Inside an array,
    text after the object, a second object or a missing end make the whole array invalid.
    White space and line breaks around the object are allowed.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{fields}>>", {"allowSingleQuotes": "false"})
    return F.when((F.size(items) == 1) & text.rlike(r"\A\s*\{") & text.rlike(r"\}\s*\z"), F.get(items, F.lit(0)))


class Number(str):
    """A JSON number, kept as the text it was written as."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def read_json(text: str | None) -> object:
    """The value of a JSON text, with numbers as ``Number``; None if it is not valid JSON."""
    try:
        return json.loads(text or "", parse_int=Number, parse_float=Number, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None


def json_text(value: object) -> str | None:
    """A value as text: strings as they are, numbers as written, lists and objects as compact JSON, null as None."""
    return value if value is None or isinstance(value, str) else _compact(value)


def _compact(value: object) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{_compact(k)}:{_compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return str(value) if isinstance(value, Number) else json.dumps(value, ensure_ascii=False)
