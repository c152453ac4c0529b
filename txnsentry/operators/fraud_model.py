"""A fitted model that scores transactions by how likely they are fraud.

Features come from the transaction, its accounts, customer and merchant, and from transactions
no later than it, so a score never depends on what happened afterwards.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.operators.detectors import DAY_SECONDS, trailing_counts
from txnsentry.operators.history import point_in_time_features
from txnsentry.session import materialize

DEFAULT_CUTOFF = "2026-09-01 00:00:00"
INPUTS = ("txn_id", "from_account_id", "to_account_id", "merchant_id", "amount", "txn_timestamp", "channel", "is_flagged",
          "from_customer_id", "is_international", "merchant_risk_tier", "hour_of_day")
LARGE, NEAR_THRESHOLD = 1000, (9500, 10000)
CHANNELS = ("online", "mobile", "branch")
FEATURES = ("amount", "relative_amount", "hour_count", "hour_payments", "large_count", "near_count", "pair_count", "pair_amount",
            "account_days", "earlier_week", "is_transfer", "is_payment", "is_abroad", "is_risky", *CHANNELS)


def features(txn: DataFrame, accounts: DataFrame) -> DataFrame:
    """txn_id, txn_timestamp, label and ``FEATURES`` of every transaction with a time.

    Transactions are stored with a row number.  Each group of features is found from the few columns
    it needs and brought back by that number, so whole rows are shuffled only once.
    """
    opened = accounts.select(F.col("account_id").alias("from_account_id"), "opened_at")
    stored = materialize(txn.select(*INPUTS).where(F.col("txn_timestamp").isNotNull()).join(opened, "from_account_id", "left")
                         .withColumn("row", F.monotonically_increasing_id()))
    value, paid = F.col("amount").cast("double"), F.col("merchant_id").isNotNull()
    low, high = NEAR_THRESHOLD
    hours = trailing_counts(stored.select("row", "from_account_id", "txn_timestamp", (paid & (value < LARGE)).alias("small")),
                            "from_account_id", "txn_timestamp", 3600,
                            measures={"hour_count": F.count(F.lit(1)), "hour_payments": F.count_if("small")})
    # Long windows only hold the large amounts, of which there are few.
    large = stored.where(value >= LARGE).select("row", "from_account_id", "to_account_id", "txn_timestamp", value.alias("value"))
    recent = trailing_counts(large.drop("to_account_id"), "from_account_id", "txn_timestamp", 7 * DAY_SECONDS, measures={
        "large_count": F.count(F.lit(1)), "near_count": F.count_if((F.col("value") >= low) & (F.col("value") < high))})
    pairs = trailing_counts(large.where("to_account_id IS NOT NULL").withColumn("pair", F.struct("from_account_id", "to_account_id")),
                            "pair", "txn_timestamp", 7 * DAY_SECONDS, measures={"pair_count": F.count(F.lit(1)), "pair_amount": F.sum("value")})
    # No feature counts a customer's merchants, so they are not handed over.
    known = point_in_time_features(stored.withColumns({"txn_id": F.col("row"), "merchant_id": F.lit(None).cast("string")})).select(
        F.col("txn_id").alias("row"), F.col("avg_amount_30d").cast("double").alias("usual"), F.col("txn_count_7d").alias("earlier_week"))
    age = (F.unix_seconds("txn_timestamp") - F.unix_seconds("opened_at")) / DAY_SECONDS
    own = {
        "amount": value, "account_days": F.coalesce(age, F.lit(-1.0)), "is_transfer": F.col("to_account_id").isNotNull(), "is_payment": paid,
        "is_abroad": F.col("is_international"), "is_risky": F.coalesce(F.col("merchant_risk_tier") == "high", F.lit(False)),
        **{c: F.coalesce(F.lower("channel") == c, F.lit(False)) for c in CHANNELS}}
    rows = stored.select("row", "txn_id", "txn_timestamp", F.col("is_flagged").cast("int").alias("label"), *(c.alias(name) for name, c in own.items()))
    out = (rows.join(hours.select("row", "hour_count", "hour_payments"), "row").join(known, "row")
           .join(recent.select("row", "large_count", "near_count"), "row", "left").join(pairs.select("row", "pair_count", "pair_amount"), "row", "left")
           .withColumn("relative_amount", F.col("amount") / (F.coalesce("usual", F.lit(0.0)) + 50)))
    return out.select("txn_id", "txn_timestamp", "label", *(F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES))


def fit(known: DataFrame) -> PipelineModel:
    """A model of ``label`` from ``FEATURES``; equal rows give an equal model, in whatever order they come."""
    parts = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(known.repartition(parts, "txn_id").sortWithinPartitions("txn_id"))
    trees = GBTClassifier(labelCol="label", maxIter=30, maxDepth=5, stepSize=0.2, subsamplingRate=0.8, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]).fit(ordered)


def fit_and_score(txn: DataFrame, accounts: DataFrame, path: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Fit a model on all transactions before ``cutoff``, save it at ``path`` and score the others with the saved one."""
    rows = materialize(features(txn, accounts))
    cut = F.lit(cutoff).cast("timestamp")
    fit(rows.where(F.col("txn_timestamp") < cut)).write().save(path)
    return score(PipelineModel.load(path), rows.where(F.col("txn_timestamp") >= cut))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(txn_id, fraud_score) with scores from 0 to 1."""
    return model.transform(rows).select("txn_id", vector_to_array("probability")[1].alias("fraud_score"))
