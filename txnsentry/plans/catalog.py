"""Exposing the silver, gold and graph tables by name for ad-hoc Spark SQL."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Only plain queries are run from text: a single SELECT or WITH statement.
_QUERY_START = re.compile(r"^\s*(select|with)\b", re.IGNORECASE)


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Register each DataFrame as a temporary view under its name; returns the names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def is_plain_query(text: str | None) -> bool:
    """True for a single SELECT/WITH statement; commands and multi-statement text are refused."""
    if not text:
        return False
    body = text.strip().rstrip(";")
    return bool(_QUERY_START.match(body)) and ";" not in body


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run a read-only query over the registered views."""
    if not is_plain_query(text):
        raise ValueError("only a single SELECT or WITH query can be run")
    return spark.sql(text.strip().rstrip(";"))
