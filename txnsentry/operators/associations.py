"""Links between customers and between merchants through shared attributes or payers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.operators.components import connected_components


def associated_customers(customers: DataFrame, max_group: int = 50) -> DataFrame:
    """Pairs of customers sharing a phone number or an email domain.

    Attribute values held by more than ``max_group`` customers (a shared
    switchboard, a webmail domain) carry no signal and give no pairs; the
    group sizes are counted first, so only groups of at most ``max_group``
    members are ever paired.
    """
    attrs = customers.select(
        "customer_id",
        F.explode(F.array(
            F.struct(F.lit("phone").alias("attribute"), F.col("phone").alias("value")),
            F.struct(F.lit("email_domain").alias("attribute"),
                     F.lower(F.substring_index(F.col("email"), "@", -1)).alias("value")),
        )).alias("a"),
    ).select("customer_id", "a.attribute", "a.value").filter(F.col("value").isNotNull()).distinct()
    sizes = attrs.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    small = sizes.filter((F.col("n") >= 2) & (F.col("n") <= max_group)).select("attribute", "value")
    members = attrs.join(small, ["attribute", "value"], "left_semi")
    left = members.select(F.col("customer_id").alias("customer_id_1"), "attribute", "value")
    right = members.select(F.col("customer_id").alias("customer_id_2"), "attribute", "value")
    return (left.join(right, ["attribute", "value"])
            .filter(F.col("customer_id_1") < F.col("customer_id_2"))
            .select("customer_id_1", "customer_id_2", "attribute", "value"))


def customer_clusters(pairs: DataFrame, txn: DataFrame) -> DataFrame:
    """Groups of customers that a chain of associated pairs ties together, with what their members sent.

    cluster_id (the smallest member), customer_ids, customer_count, txn_count, flagged_count and
    total_amount.  Transactions are added up per customer first.
    """
    members = connected_components(pairs.select("customer_id_1", "customer_id_2")).select(
        F.col("component").alias("cluster_id"), F.col("node").alias("customer_id"))
    sent = txn.groupBy(F.col("from_customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_flagged").alias("flagged"), F.sum("amount").alias("amount"))
    return members.join(sent, "customer_id", "left").groupBy("cluster_id").agg(
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"), F.count(F.lit(1)).alias("customer_count"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("txn_count"), F.coalesce(F.sum("flagged"), F.lit(0)).alias("flagged_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(25,2)").alias("total_amount"))


def merchant_overlap(txn: DataFrame, min_shared: int = 3, max_degree: int | None = None) -> DataFrame:
    """Merchant pairs paid by at least ``min_shared`` of the same accounts.

    Work grows with the sum over accounts of their distinct merchants squared.
    ``max_degree`` ignores accounts paying more merchants than that (such as
    aggregator accounts), which bounds the work but changes the answer; the
    default keeps every account and is exact.  Merchants paid by fewer than
    ``min_shared`` accounts cannot be in a pair and are dropped first.
    """
    pays = txn.filter(F.col("merchant_id").isNotNull()).select(
        F.col("from_account_id").alias("account_id"), "merchant_id").distinct()
    if max_degree is not None:
        degree = pays.groupBy("account_id").agg(F.count(F.lit(1)).alias("d"))
        pays = pays.join(degree.filter(F.col("d") <= max_degree).select("account_id"), "account_id", "left_semi")
    payers = pays.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("payers"))
    pays = pays.join(payers.filter(F.col("payers") >= min_shared).select("merchant_id"), "merchant_id",
                     "left_semi")
    left = pays.select("account_id", F.col("merchant_id").alias("merchant_id_1"))
    right = pays.select("account_id", F.col("merchant_id").alias("merchant_id_2"))
    return (left.join(right, "account_id").filter(F.col("merchant_id_1") < F.col("merchant_id_2"))
            .groupBy("merchant_id_1", "merchant_id_2").agg(F.count(F.lit(1)).alias("shared_accounts"))
            .filter(F.col("shared_accounts") >= min_shared))
