"""Column expressions used by the cleaning and enrichment rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape an email must have: something, one '@', something, a dot, something.
# Inner spaces are allowed.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"

# Allowed values after normalisation.
MERCHANT_TIERS = ("low", "medium", "high")
ACCOUNT_STATUSES = ("active", "suspended", "closed")

# Upper bounds of the amount buckets, in the currency's units: micro below 50,
# small below 500, medium below 5000, large below 10000, xlarge above.
AMOUNT_BUCKETS = (("micro", 50), ("small", 500), ("medium", 5000), ("large", 10000))
TOP_BUCKET = "xlarge"

# Hours counted as night activity: 22:00 to 05:59.
NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 6


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trimmed(c: str | Column) -> Column:
    """Upper-case after trimming spaces (tabs and other whitespace stay)."""
    return F.upper(F.trim(as_col(c)))


def lower_trimmed(c: str | Column) -> Column:
    """Lower-case after trimming spaces (tabs and other whitespace stay)."""
    return F.lower(F.trim(as_col(c)))


def valid_email(c: str | Column) -> Column:
    return as_col(c).rlike(EMAIL_PATTERN)


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Bound a value to [lo, hi] as a double; NULL stays NULL."""
    v = as_col(c)
    return (F.when(v < lo, F.lit(float(lo)))
            .when(v > hi, F.lit(float(hi)))
            .otherwise(v.cast("double")))


def amount_bucket(c: str | Column) -> Column:
    v = as_col(c)
    expr = None
    for label, upper in AMOUNT_BUCKETS:
        expr = F.when(v < upper, label) if expr is None else expr.when(v < upper, label)
    return expr.otherwise(TOP_BUCKET)


def is_international(from_country: str | Column, merchant_country: str | Column,
                     to_country: str | Column) -> Column:
    """Sender country differs from the merchant's when known, else from the receiver's when known."""
    fc, mc, tc = as_col(from_country), as_col(merchant_country), as_col(to_country)
    return (F.when(mc.isNotNull(), F.coalesce(fc != mc, F.lit(False)))
            .when(tc.isNotNull(), F.coalesce(fc != tc, F.lit(False)))
            .otherwise(F.lit(False)))


def is_night(hour: str | Column) -> Column:
    h = as_col(hour)
    return (h >= NIGHT_START_HOUR) | (h < NIGHT_END_HOUR)


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """round(part / whole * 100, places) in doubles, half-up; NULL when whole is 0."""
    return F.round(F.try_divide(part.cast("double"), whole.cast("double")) * 100.0, places)


def spread_null_key(key: str | Column, unique: str | Column, marker: str = "\u0000") -> Column:
    """A join key that never matches when ``key`` is NULL and spreads those rows.

    Outer joins keep rows whose key is NULL, but hashing sends all of them to
    one shuffle partition.  Replacing the NULL by a marker plus a short number
    made of a unique column keeps them unmatched while spreading them evenly.
    """
    k = as_col(key)
    return F.when(k.isNull(), F.concat(F.lit(marker), F.pmod(F.xxhash64(as_col(unique)), F.lit(4096)).cast("string"))).otherwise(k)


def decimals_to_doubles(df):
    """Cast every top-level decimal column to double; other columns unchanged."""
    from pyspark.sql.types import DecimalType

    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        cols.append(c.cast("double").alias(field.name) if isinstance(field.dataType, DecimalType) else c)
    return df.select(*cols)
