"""Gold layer: behavioural feature tables keyed by customer, account, account pair and merchant.

Every feature covers outgoing transactions only, so entities without one have
no row.  Amounts are summed across currencies without conversion.  One
``as_of`` instant is used for all look-backs of a run.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsentry.functions.cleaning import is_night, percent

DEFAULT_AS_OF = "2026-10-01 00:00:00"


def as_of_timestamp(as_of: str | dt.datetime | None) -> dt.datetime:
    """Normalise an as-of instant to an aware UTC datetime."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def ts_literal(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def lookback_start(as_of: dt.datetime, days: int) -> Column:
    """Midnight UTC of the date ``days`` before as_of; a row is inside when strictly after it."""
    start = dt.datetime.combine(as_of.date() - dt.timedelta(days=days), dt.time())
    return ts_literal(start)


def within(days: int, as_of: dt.datetime) -> Column:
    return F.col("txn_timestamp") > lookback_start(as_of, days)


def mean2(c: Column) -> Column:
    """Mean rounded half-up to 2 places (decimal means are first held to 6 places)."""
    return F.round(F.avg(c), 2)


CUSTOMER_INPUTS = ("from_customer_id", "merchant_id", "txn_timestamp", "amount", "hour_of_day", "is_flagged",
                   "is_international")
# Every transaction column that the gold tables read.
GOLD_INPUTS = (*CUSTOMER_INPUTS, "from_account_id", "to_account_id", "txn_date")
# What the account features and transaction pairs read, without any looked-up column.
NETWORK_INPUTS = ("from_account_id", "to_account_id", "txn_timestamp", "amount", "hour_of_day", "is_flagged", "txn_date")


def merchants_per_customer(txn: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Distinct merchants a customer paid, ever and in the last week, from one row per customer and merchant."""
    pairs = (payments(txn).groupBy(F.col("from_customer_id").alias("customer_id"), "merchant_id")
             .agg(F.count_if(within(7, as_of)).alias("recent")))
    return pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("unique_merchants_total"),
                                            F.count_if(F.col("recent") > 0).alias("unique_merchants_7d"))


def gold_customer_features(txn: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Reads ``txn`` twice (``CUSTOMER_INPUTS`` only), so pass a stored table."""
    as_of = as_of_timestamp(as_of)
    amount = F.col("amount")
    in1, in7, in30 = within(1, as_of), within(7, as_of), within(30, as_of)
    feats = (txn.groupBy(F.col("from_customer_id").alias("customer_id"))
             .agg(F.count(F.lit(1)).alias("total_txn_count"),
                  F.count_if(in1).alias("txn_count_24h"),
                  F.count_if(in7).alias("txn_count_7d"),
                  F.count_if(in30).alias("txn_count_30d"),
                  mean2(amount).cast("decimal(16,2)").alias("avg_amount"),
                  mean2(F.when(in30, amount)).cast("decimal(16,2)").alias("avg_amount_30d"),
                  F.round(F.stddev_samp(amount), 2).alias("stddev_amount"),
                  F.round(F.stddev_samp(F.when(in30, amount)), 2).alias("stddev_amount_30d"),
                  F.round(F.max(amount), 2).cast("decimal(16,2)").alias("max_single_txn"),
                  F.round(F.min(amount), 2).cast("decimal(16,2)").alias("min_single_txn"),
                  F.count_if(F.col("is_flagged")).alias("flagged_count"),
                  F.count_if(F.col("is_international")).alias("international_txn_count"),
                  F.round(F.avg("hour_of_day"), 1).alias("avg_txn_hour")))
    feats = (feats.withColumn("pct_flagged", percent(F.col("flagged_count"), F.col("total_txn_count")))
             .join(merchants_per_customer(txn, as_of), "customer_id", "left")
             .fillna(0, ["unique_merchants_total", "unique_merchants_7d"]))
    dims = customers.select("customer_id", "name", "country", "risk_score")
    return feats.join(dims, "customer_id", "inner").select(
        "customer_id", "total_txn_count", "txn_count_24h", "txn_count_7d", "txn_count_30d", "avg_amount",
        "avg_amount_30d", "stddev_amount", "stddev_amount_30d", "max_single_txn", "min_single_txn",
        "unique_merchants_total", "unique_merchants_7d", "flagged_count", "pct_flagged",
        "international_txn_count", "avg_txn_hour", "name", "country", "risk_score")


def gold_account_features(txn: DataFrame, accounts: DataFrame, as_of=None) -> DataFrame:
    """Account activity, rolled up from account-day partial sums in one pass over transactions."""
    as_of = as_of_timestamp(as_of)
    daily = (txn.groupBy("from_account_id", "txn_date")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum("amount").alias("day_amount"),
                  F.max("txn_timestamp").alias("last_ts"),
                  F.min("txn_timestamp").alias("first_ts"),
                  F.count_if(is_night("hour_of_day")).alias("night")))
    total = F.sum("day_amount").cast("decimal(25,2)")
    acc = (daily.groupBy(F.col("from_account_id").alias("account_id"))
           .agg(F.sum("n").alias("total_txn_count"),
                total.alias("__total"),
                F.max("last_ts").alias("last_txn_at"),
                F.min("first_ts").alias("first_txn_at"),
                F.sum("night").alias("__night"),
                mean2(F.col("day_amount")).cast("decimal(26,2)").alias("avg_daily_volume"),
                F.round(F.max("day_amount"), 2).cast("decimal(26,2)").alias("max_daily_volume")))
    # The mean of all rows equals the total over the count; holding it to 6
    # places first reproduces a decimal average exactly.
    mean6 = (F.col("__total") / F.col("total_txn_count").cast("decimal(20,0)")).cast("decimal(19,6)")
    span = F.datediff(F.to_date("last_txn_at"), F.to_date("first_txn_at"))
    acc = (acc.withColumn("total_amount", F.round(F.col("__total"), 2).cast("decimal(26,2)"))
           .withColumn("avg_txn_amount", F.round(mean6, 2).cast("decimal(16,2)"))
           .withColumn("night_txn_pct", percent(F.col("__night"), F.col("total_txn_count")))
           .withColumn("dormancy_days", F.datediff(date_literal(as_of.date()), F.to_date("last_txn_at")))
           .withColumn("active_span_days", span)
           .withColumn("balance_velocity",
                       F.when(F.col("active_span_days") > 0,
                              F.round(F.col("total_amount") / F.col("active_span_days"), 2))
                       .otherwise(F.col("total_amount")).cast("decimal(27,2)")))
    dims = accounts.select("account_id", "customer_id", "account_type", "currency", "balance", "status")
    return acc.join(dims, "account_id", "inner").select(
        "account_id", "total_txn_count", "total_amount", "avg_txn_amount", "last_txn_at", "first_txn_at",
        "night_txn_pct", "dormancy_days", "active_span_days", "balance_velocity", "avg_daily_volume",
        "max_daily_volume", "customer_id", "account_type", "currency", "balance", "status")


def transfers(txn: DataFrame) -> DataFrame:
    """Rows with a receiving account, whatever txn_type says."""
    return txn.filter(F.col("to_account_id").isNotNull())


def payments(txn: DataFrame) -> DataFrame:
    """Rows with a merchant, whatever txn_type says."""
    return txn.filter(F.col("merchant_id").isNotNull())


def gold_transaction_pairs(txn: DataFrame) -> DataFrame:
    amount = F.col("amount")
    return (transfers(txn).groupBy("from_account_id", "to_account_id")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.round(F.sum(amount), 2).cast("decimal(26,2)").alias("total_amount"),
                 mean2(amount).cast("decimal(16,2)").alias("avg_amount"),
                 F.round(F.min(amount), 2).cast("decimal(16,2)").alias("min_amount"),
                 F.round(F.max(amount), 2).cast("decimal(16,2)").alias("max_amount"),
                 F.min("txn_timestamp").alias("first_txn"),
                 F.max("txn_timestamp").alias("last_txn"),
                 F.max(F.col("is_flagged").cast("int")).alias("has_flagged_txn")))


def gold_merchant_risk(txn: DataFrame, merchants: DataFrame) -> DataFrame:
    amount = F.col("amount")
    feats = (payments(txn).groupBy("merchant_id")
             .agg(F.count(F.lit(1)).alias("total_txns"),
                  F.count_if(F.col("is_flagged")).alias("flagged_txns"),
                  F.count_distinct("from_customer_id").alias("unique_customers"),
                  mean2(amount).cast("decimal(16,2)").alias("avg_txn_amount"),
                  F.round(F.stddev_samp(amount), 2).alias("stddev_txn_amount"),
                  F.round(F.max(amount), 2).cast("decimal(16,2)").alias("max_txn_amount"),
                  F.round(F.sum(amount), 2).cast("decimal(26,2)").alias("total_volume")))
    feats = feats.withColumn("flag_rate", percent(F.col("flagged_txns"), F.col("total_txns")))
    dims = merchants.select("merchant_id", "name", "category", "country", "risk_tier")
    return feats.join(dims, "merchant_id", "inner").select(
        "merchant_id", "total_txns", "flagged_txns", "flag_rate", "unique_customers", "avg_txn_amount",
        "stddev_txn_amount", "max_txn_amount", "total_volume", "name", "category", "country", "risk_tier")


@dataclass(frozen=True)
class Gold:
    customer_features: DataFrame
    account_features: DataFrame
    transaction_pairs: DataFrame
    merchant_risk: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"gold_customer_features": self.customer_features,
                "gold_account_features": self.account_features,
                "gold_transaction_pairs": self.transaction_pairs,
                "gold_merchant_risk": self.merchant_risk}


def build_gold_tables(txn: DataFrame, customers: DataFrame, accounts: DataFrame, merchants: DataFrame,
                      as_of=None) -> Gold:
    as_of = as_of_timestamp(as_of)
    return Gold(gold_customer_features(txn, customers, as_of), gold_account_features(txn, accounts, as_of),
                gold_transaction_pairs(txn), gold_merchant_risk(txn, merchants))


def account_activity(txn: DataFrame) -> DataFrame:
    """Share of the busiest hour and mean transactions per active day, per sending account."""
    timed = txn.filter(F.col("txn_timestamp").isNotNull())
    hourly = timed.groupBy("from_account_id", "hour_of_day", "txn_date").agg(F.count(F.lit(1)).alias("n"))
    per_hour = hourly.groupBy("from_account_id", "hour_of_day").agg(F.sum("n").alias("n"))
    per_day = hourly.groupBy("from_account_id").agg(F.countDistinct("txn_date").alias("active_days"))
    peak = per_hour.groupBy("from_account_id").agg(F.sum("n").alias("txn_count"), F.max("n").alias("peak"))
    out = peak.join(per_day, "from_account_id")
    return out.select(
        "from_account_id", "txn_count",
        F.round(F.col("peak").cast("decimal(20,0)") * 100 / F.col("txn_count").cast("decimal(20,0)"), 2)
        .cast("double").alias("peak_hour_pct"),
        "active_days",
        F.round(F.col("txn_count").cast("decimal(20,0)") / F.col("active_days").cast("decimal(20,0)"), 2)
        .cast("double").alias("avg_daily_txn_count"))


def approx_customer_distincts(txn: DataFrame, customers: DataFrame, as_of=None, rsd: float = 0.02) -> DataFrame:
    """Customer distinct-merchant counts estimated with HyperLogLog sketches (relative error about ``rsd``).

    Sketches merge on the map side, so no (customer, merchant) pairs are
    shuffled; an empty set is estimated as exactly 0.  A sketch is as small as
    the few merchants it holds, so memory doesn't grow by a full register set
    per customer.
    """
    as_of = as_of_timestamp(as_of)
    in7 = within(7, as_of)
    lg_k = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)

    def distinct(merchants: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(merchants, lg_k)), F.lit(0).cast("long"))

    feats = (txn.groupBy(F.col("from_customer_id").alias("customer_id"))
             .agg(F.count(F.lit(1)).alias("total_txn_count"),
                  distinct(F.col("merchant_id")).alias("unique_merchants_total"),
                  distinct(F.when(in7, F.col("merchant_id"))).alias("unique_merchants_7d")))
    return feats.join(customers.select("customer_id"), "customer_id", "left_semi")
