"""Detectors for the fraud patterns the bank labels, and their scoring.

Detectors never read the labels (``is_flagged``, ``flag_reason``); the
scoring job compares their alerts with the labels afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.operators.graph import Graph, high_velocity_pairs
from txnsentry.operators.paths import cycles

MICROS_PER_SECOND = 1_000_000
DAY_SECONDS = 86_400

# Countries whose merchants count as high risk for payments from the home country.
HIGH_RISK_COUNTRIES = ("NGA", "RUS", "BRA", "VNM", "UKR")
HOME_COUNTRY = "GBR"

# Detector name and the label it is scored against.
PATTERN_LABELS = (
    ("velocity_spikes", "velocity_spike"),
    ("structuring", "structuring"),
    ("new_account_abuse", "new_account_exploitation"),
    ("high_risk_payments", "cross_border_anomaly"),
    ("cycles", "circular_ring"),
    ("high_velocity_pairs", "high_velocity_pair"),
)
# Labels whose receiving account is part of the pattern as well as the sender.
TWO_SIDED_LABELS = ("circular_ring", "high_velocity_pair")


def parse_seconds(window) -> int:
    """Seconds in a window given as seconds or as text such as '1 hour' or '7 days'."""
    if isinstance(window, (int, float)):
        return int(window)
    number, unit = str(window).split()
    unit = unit.rstrip("s").lower()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": DAY_SECONDS, "week": 7 * DAY_SECONDS}[unit]
    return int(float(number) * scale)


def trailing_counts(df: DataFrame, key: str, ts: str, window_seconds: int, bucket_seconds: int | None = None,
                    measures: dict[str, Column] | None = None) -> DataFrame:
    """Add ``window_count``: rows of the same key with time in [t - window, t], the row itself included.

    ``measures`` names other aggregates over these rows to add instead.

    Rows are split into (key, time bucket) groups so that one busy key is
    spread over many tasks.  Each bucket also receives, as context, the rows
    of the previous bucket that fall within one window of its start; every
    row is copied at most once.
    """
    w = window_seconds * MICROS_PER_SECOND
    b = max(bucket_seconds or max(window_seconds, DAY_SECONDS), window_seconds) * MICROS_PER_SECOND
    rows = df.withColumn("__t", F.unix_micros(F.col(ts))).withColumn("__bucket", F.floor(F.col("__t") / b))
    real = rows.withColumn("__ctx", F.lit(False))
    ctx = (rows.filter(F.col("__t") >= (F.col("__bucket") + 1) * b - w)
           .withColumn("__bucket", F.col("__bucket") + 1).withColumn("__ctx", F.lit(True)))
    from pyspark.sql.window import Window

    frame = Window.partitionBy(key, "__bucket").orderBy("__t").rangeBetween(-w, 0)
    measures = measures or {"window_count": F.count(F.lit(1))}
    counted = real.unionByName(ctx).withColumns({name: measure.over(frame) for name, measure in measures.items()})
    return counted.filter(~F.col("__ctx")).drop("__t", "__bucket", "__ctx")


def _burst_accounts(df: DataFrame, window_seconds: int, exceeds) -> DataFrame:
    counted = trailing_counts(df.select("from_account_id", "txn_timestamp"), "from_account_id", "txn_timestamp",
                              window_seconds)
    hits = counted.filter(exceeds(F.col("window_count")))
    return hits.groupBy("from_account_id").agg(F.max("window_count").alias("max_window_count"),
                                               F.min("txn_timestamp").alias("first_alert_at"))


def velocity_spikes(txn: DataFrame, more_than: int = 10, window="1 hour") -> DataFrame:
    """Accounts with more than ``more_than`` transactions in some trailing window."""
    timed = txn.filter(F.col("txn_timestamp").isNotNull())
    return _burst_accounts(timed, parse_seconds(window), lambda c: c > more_than)


def structuring(txn: DataFrame, lo: float = 9500, hi: float = 10000, min_count: int = 3, days: int = 7) -> DataFrame:
    """Accounts with at least ``min_count`` amounts in [lo, hi) within a trailing ``days``."""
    near = txn.filter(F.col("txn_timestamp").isNotNull() & (F.col("amount") >= lo) & (F.col("amount") < hi))
    return _burst_accounts(near, days * DAY_SECONDS, lambda c: c >= min_count)


def new_account_abuse(txn: DataFrame, accounts: DataFrame, hours: int = 48, min_amount: float = 3000,
                      min_count: int = 2) -> DataFrame:
    """Accounts sending several large amounts between opening and ``hours`` later."""
    large = txn.filter(F.col("amount") >= min_amount).select("from_account_id", "amount", "txn_timestamp")
    opened = accounts.select(F.col("account_id").alias("from_account_id"), "opened_at")
    early = large.join(opened, "from_account_id").filter(
        (F.col("txn_timestamp") >= F.col("opened_at"))
        & (F.col("txn_timestamp") <= F.col("opened_at") + F.make_interval(hours=F.lit(hours))))
    return (early.groupBy(F.col("from_account_id").alias("account_id"), "opened_at")
            .agg(F.count(F.lit(1)).alias("large_txn_count"),
                 F.sum("amount").cast("decimal(25,2)").alias("large_txn_total"))
            .filter(F.col("large_txn_count") >= min_count))


def high_risk_payments(txn: DataFrame, home: str = HOME_COUNTRY, risky=HIGH_RISK_COUNTRIES,
                       min_amount: float = 500) -> DataFrame:
    return (txn.filter((F.col("from_country") == home) & F.col("merchant_country").isin(*risky)
                       & (F.col("amount") >= min_amount))
            .select("txn_id", "from_account_id", "merchant_id", "merchant_country", "amount", "txn_timestamp"))


# Transaction columns that the detectors and their scores read.
ALERT_INPUTS = ("txn_id", "from_account_id", "to_account_id", "merchant_id", "amount", "txn_timestamp", "from_country",
                "merchant_country", "is_flagged", "flag_reason")


def fraud_alerts(txn: DataFrame, accounts: DataFrame, g: Graph) -> DataFrame:
    """One row per (account_id, pattern) across all detectors at their defaults, without limits."""
    parts = [
        velocity_spikes(txn).select(F.col("from_account_id").alias("account_id"), F.lit("velocity_spikes")),
        structuring(txn).select(F.col("from_account_id").alias("account_id"), F.lit("structuring")),
        new_account_abuse(txn, accounts).select("account_id", F.lit("new_account_abuse")),
        high_risk_payments(txn).select(F.col("from_account_id").alias("account_id"), F.lit("high_risk_payments")),
        cycles(g).select(F.explode("accounts").alias("account_id"), F.lit("cycles")),
    ]
    hv = high_velocity_pairs(g, limit=None)
    parts.append(hv.select(F.col("from_account").alias("account_id"), F.lit("high_velocity_pairs")))
    parts.append(hv.select(F.col("to_account").alias("account_id"), F.lit("high_velocity_pairs")))
    out = parts[0].toDF("account_id", "pattern")
    for p in parts[1:]:
        out = out.unionAll(p.toDF("account_id", "pattern"))
    return out.distinct()


def labelled_accounts(txn: DataFrame) -> DataFrame:
    """(label, account_id) for accounts on flagged rows; both ends for two-sided labels."""
    flagged = txn.filter(F.col("is_flagged")).withColumn("label", F.split(F.col("flag_reason"), ":", 2)[0])
    senders = flagged.select("label", F.col("from_account_id").alias("account_id"))
    receivers = (flagged.filter(F.col("label").isin(*TWO_SIDED_LABELS) & F.col("to_account_id").isNotNull())
                 .select("label", F.col("to_account_id").alias("account_id")))
    return senders.unionAll(receivers).distinct()


def pattern_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(PATTERN_LABELS), "pattern string, label string")


def score_detectors(alerts: DataFrame, txn: DataFrame) -> DataFrame:
    """Precision and recall of each detector against the labels, by account."""
    patterns = pattern_table(txn.sparkSession)
    labelled = labelled_accounts(txn).join(F.broadcast(patterns), "label").select(
        "pattern", "account_id", F.lit(True).alias("is_labelled"))
    alerted = alerts.select("pattern", "account_id", F.lit(True).alias("is_alerted"))
    both = alerted.join(labelled, ["pattern", "account_id"], "full_outer")
    stats = both.groupBy("pattern").agg(F.count_if(F.col("is_alerted")).alias("alerted"),
                                        F.count_if(F.col("is_labelled")).alias("labelled"),
                                        F.count_if(F.col("is_alerted") & F.col("is_labelled")).alias("hits"))
    out = patterns.select("pattern").join(stats, "pattern", "left").select(
        "pattern", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("alerted", "labelled", "hits")])
    return out.select("pattern", "alerted", "labelled", "hits",
                      F.try_divide(F.col("hits").cast("double"), F.col("alerted").cast("double")).alias("precision"),
                      F.try_divide(F.col("hits").cast("double"), F.col("labelled").cast("double")).alias("recall"))
