"""Named reports over the gold tables, answering the analysts' standing questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.operators.cleaning import preview
from txnsentry.operators.graph import top_k


def top_risk_customers(customer_features: DataFrame, k: int = 15) -> DataFrame:
    out = customer_features.select("name", "country", "total_txn_count", "flagged_count", "pct_flagged",
                                   "max_single_txn", "avg_amount_30d", "customer_id")
    return top_k(out, [F.desc("pct_flagged"), "customer_id"], k).drop("customer_id")


def top_risk_merchants(merchant_risk: DataFrame, k: int = 15) -> DataFrame:
    out = merchant_risk.select("name", "category", "country", "risk_tier", "total_txns", "flagged_txns",
                               "flag_rate", "merchant_id")
    return top_k(out, [F.desc("flag_rate"), "merchant_id"], k).drop("merchant_id")


def flagged_customers(customer_features: DataFrame, k: int = 20) -> DataFrame:
    out = customer_features.filter(F.col("flagged_count") > 0).select(
        "name", "country", "total_txn_count", "flagged_count", "pct_flagged", "max_single_txn", "customer_id")
    return top_k(out, [F.desc("pct_flagged"), "customer_id"], k).drop("customer_id")


def flagged_merchants(merchant_risk: DataFrame, k: int = 20) -> DataFrame:
    """Merchants with a flagged payment, ranked by flag rate (not by flagged count)."""
    out = merchant_risk.filter(F.col("flagged_txns") > 0).select(
        "name", "category", "country", "risk_tier", "total_txns", "flagged_txns", "flag_rate", "merchant_id")
    return top_k(out, [F.desc("flag_rate"), "merchant_id"], k).drop("merchant_id")


def merchants_above_rate(merchant_risk: DataFrame, rate: float = 15) -> DataFrame:
    out = merchant_risk.filter(F.col("flag_rate") > rate).select(
        "merchant_id", "name", "category", "flag_rate", "total_txns", "flagged_txns")
    return out.orderBy(F.desc("flag_rate"), "merchant_id")


def dormant_high_velocity(account_features: DataFrame, days: int = 30) -> DataFrame:
    out = account_features.filter(F.col("dormancy_days") > days).select(
        "account_id", "customer_id", "dormancy_days", "balance_velocity", "total_amount", "last_txn_at")
    return out.orderBy(F.desc("balance_velocity"), "account_id")


def volume_by_country(txn: DataFrame) -> DataFrame:
    return txn.groupBy("from_country").agg(F.count(F.lit(1)).alias("txn_count"),
                                           F.sum("amount").cast("decimal(25,2)").alias("total_amount"))


def derived_sample(txn: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` enriched transactions with their derived columns, for inspection."""
    return preview(txn.select("txn_id", "amount", "amount_bucket", "hour_of_day", "day_of_week",
                              "is_international", "from_customer_name", "merchant_name"), n)


def metric_alerts(previous: DataFrame, current: DataFrame, key: str = "merchant_id", metric: str = "flag_rate",
                  factor: float = 2) -> DataFrame:
    """Keys whose metric grew by at least ``factor`` between two snapshots (previous value above 0)."""
    prev = previous.select(key, F.col(metric).alias("previous_value"))
    cur = current.select(key, F.col(metric).alias("current_value"))
    return (prev.join(cur, key, "inner")
            .filter((F.col("previous_value") > 0) & (F.col("current_value") >= factor * F.col("previous_value")))
            .select(key, F.col("previous_value").cast("double"), F.col("current_value").cast("double"),
                    (F.col("current_value") / F.col("previous_value")).cast("double").alias("ratio")))
