"""Features of a transaction's customer as they stood just before it.

Every look-back window starts at a midnight, so a feature is a sum over whole earlier days and
over the part of the transaction's own day that lies before it.  Days are added up first; a
busy customer's transactions are then only sorted within a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MERCHANT_DAYS = 7
INPUTS = ("txn_id", "from_customer_id", "txn_timestamp", "is_flagged", "amount", "merchant_id")


def _merchant_changes(txn: DataFrame) -> DataFrame:
    """When a customer's payment stops counting as the latest one to its merchant: (customer_id, time, merchants = -1).

    That is at the next payment to the merchant, or when its day leaves the look-back window.
    """
    paid = txn.where(F.col("merchant_id").isNotNull())
    keys = ["customer_id", "merchant_id", "day"]
    days = paid.groupBy(*keys).agg(F.min("time").alias("first"))
    following = F.lead("first").over(Window.partitionBy("customer_id", "merchant_id").orderBy("day"))
    nearest = F.lead("time").over(Window.partitionBy(*keys).orderBy("time"))
    paid = paid.withColumn("next", nearest).join(days.withColumn("following", following).drop("first"), keys)
    # A payment at midnight is inside windows that start before that instant, so it leaves a day earlier.
    leaves = (F.floor((F.col("time") - 1) / MICROS_PER_DAY) + MERCHANT_DAYS + 1) * MICROS_PER_DAY - 1
    return paid.select("customer_id", F.least(F.coalesce("next", "following", leaves), leaves).alias("time"), F.lit(-1).alias("merchants"))


def point_in_time_features(txn: DataFrame) -> DataFrame:
    """One row per transaction with a time: its customer's features from strictly earlier transactions.

    They equal the customer features of a gold table built just before the transaction.  A
    customer without earlier transactions has counts of 0 and no amounts.
    """
    time = F.unix_micros("txn_timestamp")
    own = txn.where(F.col("txn_timestamp").isNotNull()).select(
        "txn_id", F.col("from_customer_id").alias("customer_id"), "txn_timestamp", "is_flagged", "amount", "merchant_id",
        time.alias("time"), F.floor(time / MICROS_PER_DAY).alias("day"))
    changes = _merchant_changes(own).withColumn("day", F.floor(F.col("time") / MICROS_PER_DAY))
    rows = own.withColumns({"n": F.lit(1), "merchants": F.col("merchant_id").isNotNull().cast("int")}).drop("merchant_id")
    rows = rows.unionByName(changes, allowMissingColumns=True)
    square = F.col("amount") * F.col("amount")
    at_midnight = F.col("time") == F.col("day") * MICROS_PER_DAY

    sums = {"n": F.col("n"), "amount": F.col("amount"), "square": square}
    daily = rows.groupBy("customer_id", "day").agg(
        *(F.sum(c).alias(name) for name, c in sums.items()), *(F.sum(F.when(at_midnight, c)).alias(f"{name}_midnight") for name, c in sums.items()),
        F.max("amount").alias("most"), F.sum("merchants").alias("merchants"))
    by_day = Window.partitionBy("customer_id").orderBy("day")

    def earlier(name: str, days: int) -> Column:
        """The sum over that many days before, without what lies exactly on the first midnight."""
        whole = F.sum(name).over(by_day.rangeBetween(-days, -1))
        edge = F.sum(f"{name}_midnight").over(by_day.rangeBetween(-days, -days))
        return F.coalesce(whole, F.lit(0)) - F.coalesce(edge, F.lit(0))

    past = by_day.rangeBetween(Window.unboundedPreceding, -1)
    daily = daily.select("customer_id", "day", *(earlier("n", d).alias(f"n{d}") for d in (1, 7, 30)), earlier("amount", 30).alias("amount30"),
                         earlier("square", 30).alias("square30"), F.max("most").over(past).alias("most_before"), F.sum("merchants").over(past).alias("merchants_before"))
    today = Window.partitionBy("customer_id", "day").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "n_today": F.coalesce(F.sum("n").over(today), F.lit(0)), "amount_today": F.coalesce(F.sum("amount").over(today), F.lit(0)),
        "square_today": F.coalesce(F.sum(square).over(today), F.lit(0)), "most_today": F.max("amount").over(today),
        "merchants_today": F.sum("merchants").over(today)})
    out = rows.where(F.col("txn_id").isNotNull()).join(daily, ["customer_id", "day"])

    n30 = (F.col("n30") + F.col("n_today")).cast("decimal(18,0)")
    total, squares = F.col("amount30") + F.col("amount_today"), F.col("square30") + F.col("square_today")
    mean = F.when(n30 > 0, F.round((total / n30).cast("decimal(19,6)"), 2))
    spread = squares.cast("decimal(38,8)") - (total.cast("decimal(19,2)") * total.cast("decimal(19,2)") / n30).cast("decimal(38,8)")
    deviation = F.when(n30 > 1, F.round(F.sqrt(F.greatest(spread, F.lit(0)).cast("double") / (n30 - 1).cast("double")), 2))
    return out.select(
        "txn_id", "customer_id", "txn_timestamp", "is_flagged",
        *((F.col(f"n{d}") + F.col("n_today")).cast("bigint").alias(f"txn_count_{name}") for d, name in ((1, "24h"), (7, "7d"))),
        mean.cast("decimal(16,2)").alias("avg_amount_30d"), deviation.alias("stddev_amount_30d"),
        (F.coalesce("merchants_before", F.lit(0)) + F.coalesce("merchants_today", F.lit(0))).cast("bigint").alias("unique_merchants_7d"),
        F.greatest("most_before", "most_today").cast("decimal(16,2)").alias("max_single_txn"))
