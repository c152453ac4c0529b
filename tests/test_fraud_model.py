"""The fraud model: ranking quality on later transactions, and scores that know nothing of later labels."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from txnsentry import jobs
from txnsentry.operators import fraud_model
from txnsentry.session import materialize


def ranking_quality(scored: pd.DataFrame) -> float:
    """The share of pairs of a flagged and an unflagged row that are ranked right."""
    ranks, flagged = scored["fraud_score"].rank(), scored["is_flagged"]
    n = flagged.sum()
    return (ranks[flagged].sum() - n * (n + 1) / 2) / (n * (~flagged).sum())


@pytest.fixture(scope="module")
def silver(spark, sf001):
    s = jobs.silver_tables(spark, sf001)
    return materialize(s.transaction), materialize(s.account)


def test_scores_rank_later_fraud_and_ignore_later_labels(spark, silver, tmp_path):
    txn, accounts = silver
    late = F.col("txn_timestamp") >= F.lit(fraud_model.DEFAULT_CUTOFF).cast("timestamp")
    scores = fraud_model.fit_and_score(txn, accounts, str(tmp_path / "model")).toPandas()
    labels = txn.where(late).select("txn_id", "is_flagged").toPandas()
    scored = scores.merge(labels, on="txn_id")
    assert len(scored) == len(scores) == len(labels) and scores["fraud_score"].between(0, 1).all()
    assert scored["is_flagged"].sum() >= 50 and ranking_quality(scored) >= 0.97

    turned = txn.withColumn("is_flagged", F.when(late, ~F.col("is_flagged")).otherwise(F.col("is_flagged")))
    again = fraud_model.fit_and_score(turned, accounts, str(tmp_path / "again")).toPandas().set_index("txn_id")["fraud_score"]
    assert (again - scores.set_index("txn_id")["fraud_score"]).abs().max() < 1e-9

    # The saved model scores the past without its future.
    day = F.col("txn_timestamp") < F.lit("2026-09-10").cast("timestamp")
    rows = fraud_model.features(txn.where(day), accounts).where(late)
    alone = fraud_model.score(PipelineModel.load(str(tmp_path / "model")), rows).toPandas().merge(scores, on="txn_id")
    assert len(alone) > 100 and (alone["fraud_score_x"] - alone["fraud_score_y"]).abs().max() < 1e-9


def test_features_are_joined_by_row_number(spark, silver):
    plan = fraud_model.features(*silver)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert any("row#" in line for line in joins) and not any("txn_id#" in line for line in joins)
