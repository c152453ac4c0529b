"""Data-quality checks derived from the source schema, and size summaries.

Each check is one aggregation pass per table (conditional counts) plus key
aggregations and anti-joins for uniqueness and references; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsentry.operators.gold import as_of_timestamp, ts_literal
from txnsentry.sources.schemas import SOURCE_SCHEMAS

# Columns the source schema allows to be NULL; every other column is NOT NULL, keys too.
NULLABLE_COLUMNS = (("dim_customer", "phone"), ("dim_merchant", "city"), ("dim_account", "closed_at"),
                    ("fact_transaction", "to_account_id"), ("fact_transaction", "merchant_id"),
                    ("fact_transaction", "flag_reason"))

PRIMARY_KEYS = {"dim_customer": "customer_id", "dim_merchant": "merchant_id", "dim_account": "account_id",
                "fact_transaction": "txn_id"}

# (table, column) pairs declared UNIQUE besides the primary keys.
UNIQUE_COLUMNS = (("dim_customer", "email"),)

# (child table, column, parent table, parent key).
FOREIGN_KEYS = (
    ("dim_account", "customer_id", "dim_customer", "customer_id"),
    ("fact_transaction", "from_account_id", "dim_account", "account_id"),
    ("fact_transaction", "to_account_id", "dim_account", "account_id"),
    ("fact_transaction", "merchant_id", "dim_merchant", "merchant_id"),
)

# Allowed values, compared with exact case; NULL passes.
ENUMS = (
    ("dim_merchant", "risk_tier", ("low", "medium", "high")),
    ("dim_account", "account_type", ("current", "savings", "credit")),
    ("dim_account", "status", ("active", "suspended", "closed")),
    ("fact_transaction", "channel", ("online", "mobile", "atm", "branch", "pos")),
    ("fact_transaction", "txn_type", ("payment", "transfer", "withdrawal", "deposit")),
)

# Maximum lengths in characters of the text columns.
MAX_LENGTHS = {"name": 200, "email": 255, "phone": 20, "country": 3, "category": 50, "city": 100,
               "account_type": 20, "currency": 3, "status": 15, "risk_tier": 10, "channel": 20, "txn_type": 20,
               "flag_reason": 100}

# Values the source schema fills in when an insert omits the column; ``None``
# stands for the load instant.
COLUMN_DEFAULTS = {
    "dim_customer": {"risk_score": 0, "created_at": None, "updated_at": None},
    "dim_merchant": {"risk_tier": "medium", "created_at": None},
    "dim_account": {"currency": "GBP", "balance": 0, "status": "active", "opened_at": None},
    "fact_transaction": {"currency": "GBP", "txn_timestamp": None, "is_flagged": False},
}

ACCEPTED_CURRENCIES = ("GBP", "USD", "EUR")
EXPECTED_SPAN = ("2026-07-02 00:00:00", "2026-10-01 00:00:00")


def _check_rows(table: str, checks: list[tuple[str, str, Column]], df: DataFrame) -> DataFrame:
    """One row per (rule, column) check with the number of rows where its condition holds."""
    counts = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
    stack = ", ".join(f"'{rule}', '{col}', c{i}" for i, (rule, col, _) in enumerate(checks))
    return counts.selectExpr(f"stack({len(checks)}, {stack}) AS (rule, column_name, violations)").select(
        F.lit(table).alias("table_name"), "rule", "column_name", F.col("violations").cast("bigint"))


def check_constraints(sources: dict[str, DataFrame]) -> DataFrame:
    """Violations per table, rule and column; zero counts included."""
    parts = []
    for table, df in sources.items():
        cols = [c for c in SOURCE_SCHEMAS[table].fieldNames()]
        checks = [("not_null", c, F.col(c).isNull()) for c in cols if (table, c) not in NULLABLE_COLUMNS]
        checks += [("enum", c, ~F.col(c).isin(*allowed)) for t, c, allowed in ENUMS if t == table]
        checks += [("length", c, F.length(c) > MAX_LENGTHS[c]) for c in cols if c in MAX_LENGTHS]
        if table == "fact_transaction":
            checks.append(("positive", "amount", F.col("amount") <= 0))
        parts.append(_check_rows(table, checks, df))

        key = PRIMARY_KEYS[table]
        parts.append(_shared_rows(df, key, count_null=True).select(
            F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"), F.lit(key).alias("column_name"),
            "violations"))
        for t, c in UNIQUE_COLUMNS:
            if t == table:
                parts.append(_shared_rows(df, c, count_null=False).select(
                    F.lit(table).alias("table_name"), F.lit("unique").alias("rule"), F.lit(c).alias("column_name"),
                    "violations"))
    for child, col, parent, pkey in FOREIGN_KEYS:
        orphans = (sources[child].select(col).filter(F.col(col).isNotNull())
                   .join(sources[parent].select(F.col(pkey).alias(col)), col, "left_anti"))
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(child).alias("table_name"), F.lit("foreign_key").alias("rule"), F.lit(col).alias("column_name"),
            "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _shared_rows(df: DataFrame, col: str, count_null: bool) -> DataFrame:
    """Rows whose value is shared with another row (and, if asked, rows whose value is NULL)."""
    per_value = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    bad = (F.col("n") > 1) & F.col(col).isNotNull()
    if count_null:
        bad = bad | F.col(col).isNull()
    return per_value.agg(F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).cast("bigint").alias("violations"))


# Columns whose values must not repeat, checked value by value.
UNIQUE_CHECKED = (("dim_customer", "customer_id"), ("dim_customer", "email"), ("dim_merchant", "merchant_id"),
                  ("dim_account", "account_id"), ("fact_transaction", "txn_id"))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values (all non-NULL) that occur in more than one row, with their count."""
    present = df
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)


def check_unique(sources: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL values occurring in more than one row of a column that must be unique."""
    out = None
    for table, col in UNIQUE_CHECKED:
        dups = duplicate_keys(sources[table], [col]).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("key_value"), "occurrences")
        out = dups if out is None else out.unionByName(dups)
    return out


def apply_defaults(df: DataFrame, table: str, now=None) -> DataFrame:
    """Add the columns an extract omitted, with the schema's defaults, in the table's column order."""
    now_ts = as_of_timestamp(now)
    schema = SOURCE_SCHEMAS[table]
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name))
            continue
        if field.name not in COLUMN_DEFAULTS[table]:
            raise ValueError(f"{table}.{field.name} is missing and has no default")
        value = COLUMN_DEFAULTS[table][field.name]
        lit = ts_literal(now_ts) if value is None else F.lit(value)
        cols.append(lit.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def iso_utc(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def validate_transactions(txn: DataFrame, currencies=ACCEPTED_CURRENCIES, lo=EXPECTED_SPAN[0],
                          hi=EXPECTED_SPAN[1]) -> DataFrame:
    """One row per source row and failed check ('currency' or 'timestamp')."""
    lo_ts, hi_ts = ts_literal(as_of_timestamp(lo)), ts_literal(as_of_timestamp(hi))
    ts = F.col("txn_timestamp")
    bad_currency = F.col("currency").isNull() | ~F.col("currency").isin(*currencies)
    bad_time = ts.isNull() | (ts < lo_ts) | (ts > hi_ts)
    checks = F.array(
        F.when(bad_currency, F.struct(F.lit("currency").alias("check_name"), F.col("currency").alias("bad_value"))),
        F.when(bad_time, F.struct(F.lit("timestamp").alias("check_name"), iso_utc(ts).alias("bad_value"))))
    return (txn.select("txn_id", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("c"))
            .select("txn_id", "c.check_name", "c.bad_value"))


def source_summary(sources: dict[str, DataFrame]) -> DataFrame:
    """One row: customers, merchants, accounts, transactions (repeats included) and flagged transactions."""
    names = (("customers", "dim_customer"), ("merchants", "dim_merchant"), ("accounts", "dim_account"),
             ("transactions", "fact_transaction"))
    parts = [sources[t].agg(F.count(F.lit(1)).alias("n")).select(F.lit(label).alias("metric"), "n")
             for label, t in names]
    parts.append(sources["fact_transaction"].agg(F.count_if(F.col("is_flagged")).alias("n"))
                 .select(F.lit("flagged").alias("metric"), "n"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    labels = [label for label, _ in names] + ["flagged"]
    wide = stacked.groupBy().pivot("metric", labels).agg(F.sum("n"))
    return wide.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in labels])


def layer_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table of a layer plus a 'total' row."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    total = counts.agg(F.sum("row_count").cast("bigint").alias("row_count")).select(
        F.lit("total").alias("table_name"), "row_count")
    return counts.unionByName(total)


def flag_breakdown(txn: DataFrame) -> DataFrame:
    return (txn.filter(F.col("is_flagged")).groupBy("flag_reason").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), "flag_reason"))

