"""Answering the assistant's logged replies: SQL runs on Spark, graph questions
go to the matching graph operator.

Each distinct (target, query) pair is answered once, however many replies
carry it; the stored results of all of them are joined back to the replies.  Only the distinct query texts reach the driver.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.operators import graph as graph_ops
from txnsentry.operators import paths
from txnsentry.operators.graph import Graph
from txnsentry.plans.catalog import is_plain_query, run_sql
from txnsentry.session import materialize
from txnsentry.sources.responses import parse_envelopes

# Recognisable features of the graph questions the assistant answers, mapped to
# the operator that computes them; the first match wins.
GRAPH_ROUTES: tuple[tuple[str, str], ...] = (
    (r"count\s*\(\s*distinct\s+s\s*\)", "money_mules"),
    (r"\.country\s*<>", "cross_border_flows"),
    (r"has_flagged_txn", "flagged_network"),
    (r"txn_count\s*>=", "high_velocity_pairs"),
    (r"flag_rate\s*>", "merchant_hotspots"),
    (r"\]->\s*\(\s*a\s*\)\s*where\s+a\.account_id\s*<\s*b\.account_id\s+return", "rings"),
    (r":OWNS\]->.*count\s*\(", "multi_account_customers"),
    (r"labels\s*\(", "node_counts"),
    (r"type\s*\(", "edge_counts"),
)

# Thresholds in a question's text and the operator parameters they set.
THRESHOLDS: dict[str, tuple[tuple[str, str, type], ...]] = {
    "high_velocity_pairs": ((r"txn_count\s*>=\s*(\d+)", "min_count", int),),
    "merchant_hotspots": ((r"flag_rate\s*>\s*(\d+(?:\.\d+)?)", "min_rate", float),),
    "money_mules": ((r"\bi\s*>=\s*(\d+)", "min_in", int), (r"\bo\s*>=\s*(\d+)", "min_out", int)),
}


def ascending_rings(g: Graph, limit: int | None = None) -> DataFrame:
    """Closed three-transfer walks whose first account has a smaller id than the second."""
    found = paths.ring_rotations(g, limit=None).where("account_1 < account_2")
    return graph_ops.top_k(found, ["account_1", "account_2", "account_3"], limit)


GRAPH_OPERATORS: dict[str, Callable[..., DataFrame]] = {
    "money_mules": graph_ops.money_mules,
    "cross_border_flows": graph_ops.cross_border_flows,
    "flagged_network": graph_ops.flagged_network,
    "high_velocity_pairs": graph_ops.high_velocity_pairs,
    "merchant_hotspots": graph_ops.merchant_hotspots,
    "rings": ascending_rings,
    "multi_account_customers": graph_ops.multi_account_customers,
}

_LIMIT = re.compile(r"\blimit\s+(\d+)", re.IGNORECASE)

RESULT_SCHEMA = "route_key string, query_name string, status string, error string, row_json string"


def route_graph_query(text: str) -> tuple[str | None, int | None]:
    """The graph operator a graph query asks for, and its LIMIT if any."""
    name = next((op for pattern, op in GRAPH_ROUTES if re.search(pattern, text, re.IGNORECASE | re.DOTALL)), None)
    m = _LIMIT.search(text)
    return name, (int(m.group(1)) if m else None)


def _rows_as_json(df: DataFrame, key: str, query_name: str | None) -> DataFrame:
    return df.select(F.lit(key).alias("route_key"), F.lit(query_name).cast("string").alias("query_name"),
                     F.lit("ok").alias("status"), F.lit(None).cast("string").alias("error"),
                     F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row_json"))


def _status_row(spark: SparkSession, key: str, query_name: str | None, status: str, error: str | None) -> DataFrame:
    return spark.createDataFrame([(key, query_name, status, error, None)], RESULT_SCHEMA)


def answer_graph_question(g: Graph, text: str) -> tuple[str | None, DataFrame | None]:
    """The operator that a graph question asks for and its answer under the question's thresholds and LIMIT."""
    name, limit = route_graph_query(text)
    if name is None:
        return None, None
    if name not in GRAPH_OPERATORS:
        return name, getattr(graph_ops, name)(g)
    found = ((parameter, kind, re.search(pattern, text, re.IGNORECASE)) for pattern, parameter, kind in THRESHOLDS.get(name, ()))
    return name, GRAPH_OPERATORS[name](g, limit=limit, **{parameter: kind(m[1]) for parameter, kind, m in found if m})


def _answer(spark: SparkSession, g: Graph, target: str, query: str, key: str) -> DataFrame:
    """One question's result rows, computed and stored here so that a failure stays its own."""
    name = None
    try:
        if target == "sql":
            if not is_plain_query(query):
                return _status_row(spark, key, None, "refused", "not a single read-only query")
            return materialize(_rows_as_json(run_sql(spark, query), key, None))
        if target == "cypher":
            name, answer = answer_graph_question(g, query)
            if name is None:
                return _status_row(spark, key, None, "unsupported", "no graph operator answers this query")
            return materialize(_rows_as_json(answer, key, name))
    except PySparkException as error:
        return _status_row(spark, key, name, "error", str(error))
    return _status_row(spark, key, None, "unsupported", f"unknown target {target!r}")


def answer_logged_questions(responses: DataFrame, g: Graph) -> DataFrame:
    """response_id, ok, target, query_name, status, error, row_json: one row per result row.

    Views for the SQL branch must already be registered.  Replies that cannot
    be decoded give one row with status 'undecodable'.
    """
    spark = responses.sparkSession
    env = parse_envelopes(responses).withColumn("route_key", F.sha2(
        F.concat_ws("\u0001", F.lower(F.col("target")), F.col("query")), 256))
    distinct = (env.filter(F.col("ok")).select("route_key", F.lower("target").alias("target"), "query")
                .dropDuplicates(["route_key"]).collect())
    results = [_answer(spark, g, r.target, r.query, r.route_key) for r in distinct]
    if results:
        answers = results[0]
        for df in results[1:]:
            answers = answers.unionByName(df)
    else:
        answers = spark.createDataFrame([], RESULT_SCHEMA)
    decoded = env.join(answers, "route_key", "left")
    return decoded.select("response_id", "ok", "target",
                          "query_name",
                          F.when(F.col("ok"), F.coalesce(F.col("status"), F.lit("no_rows")))
                          .otherwise(F.lit("undecodable")).alias("status"),
                          "error", "row_json")
