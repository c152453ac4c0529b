"""Row-level cleaning steps as DataFrame operators, composed by the silver layer."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.functions.cleaning import lower_trimmed, upper_trimmed
from txnsentry.operators.dedup import keep_first, newest_first


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename: ``{new_name: source_column}``."""
    return df.select(*[F.col(f"`{src}`").alias(new) for new, src in mapping.items()])


def normalize(df: DataFrame, upper: Iterable[str] = (), lower: Iterable[str] = ()) -> DataFrame:
    """Trim spaces, then upper-case the ``upper`` columns and lower-case the ``lower`` ones."""
    cols = {c: upper_trimmed(c) for c in upper}
    cols.update({c: lower_trimmed(c) for c in lower})
    return df.withColumns(cols) if cols else df


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``; empty strings pass."""
    return df.na.drop(subset=list(cols))


def keep_enum(df: DataFrame, col: str, allowed: Iterable[str]) -> DataFrame:
    """Keep rows whose ``col`` is one of ``allowed``; NULL is dropped."""
    return df.filter(F.col(col).isin(*allowed))


def repair_status(df: DataFrame) -> DataFrame:
    """A closed account without a closing date is treated as active."""
    return df.withColumn("status", F.when((F.col("status") == "closed") & F.col("closed_at").isNull(), "active")
                         .otherwise(F.col("status")))


def positive_amount(df: DataFrame) -> DataFrame:
    return df.filter(F.col("amount") > 0)


def time_parts(df: DataFrame, ts: str = "txn_timestamp") -> DataFrame:
    """hour_of_day 0-23, day_of_week 1 = Sunday .. 7 = Saturday, and the date, all in the session's UTC clock."""
    c = F.col(ts)
    return df.withColumns({"hour_of_day": F.hour(c), "day_of_week": F.dayofweek(c), "txn_date": F.to_date(c)})


def keep_latest(df: DataFrame, keys: Sequence[str], order_col: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Newest ``order_col`` per key (NULL times last), ties settled by ``tiebreak`` then the other columns."""
    return keep_first(df, keys, newest_first(order_col), tiebreak=tiebreak)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, for inspection."""
    return df.limit(n)
