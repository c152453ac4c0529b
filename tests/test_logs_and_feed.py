"""Assistant and graph reply decoding, feed parsing and quarantine, checked against Python's json module."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from txnsentry.operators.feed import feed_rejects, parse_feed
from txnsentry.plans.catalog import is_plain_query
from txnsentry.sources.responses import flatten_graph_results, parse_envelopes
from txnsentry.sources.tables import read_table


def _py_envelope(body):
    try:
        doc = json.loads(body)
        content = doc["choices"][0]["message"]["content"]
    except (ValueError, KeyError, IndexError, TypeError):
        return (False, None, None, None)
    if not isinstance(content, str) or "{" not in content or "}" not in content:
        return (False, None, None, None)
    text = content[content.index("{"):content.rindex("}") + 1]
    try:
        env = json.loads(text)
    except ValueError:
        return (False, None, None, None)
    if not isinstance(env, dict):
        return (False, None, None, None)

    def field(k):
        v = env.get(k)
        return "" if v is None else (v if isinstance(v, str) else json.dumps(v))

    return (True, field("target"), field("query"), field("explanation"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_envelopes_match_json_module(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r.response_id: (r.ok, r.target, r.query, r.explanation)
           for r in parse_envelopes(read_table(spark, folder, "assistant_responses")).collect()}
    rows = duckdb.sql(f"SELECT response_id, body FROM '{folder}/assistant_responses.parquet'").fetchall()
    want = {rid: _py_envelope(body) for rid, body in rows}
    assert got == want


def test_envelope_edge_cases(spark):
    # Made-up reply bodies for the test.
    bodies = [
        (1, json.dumps({"choices": [{"message": {"content": 'Sure: {"target": "SQL", "query": "SELECT 1"}'}}]})),
        (2, json.dumps({"error": {"message": "rate limited"}})),
        (3, '{"choices": [{"message": {"content": "{\\"target\\": \\"sql\\"'),
        (4, json.dumps({"choices": [{"message": {"content": "no envelope here"}}]})),
        (5, json.dumps({"choices": [{"message": {"content": '{"target":"cypher","query":"MATCH (n) RETURN n",'
                                                              '"explanation":"caf\\u00e9 \\"q\\"\\n"}'}}]})),
        (6, json.dumps({"choices": [{"message": {"content": {"target": "sql", "query": "SELECT 1"}}}]})),
        (7, json.dumps({"choices": [{"message": {"content": None}}]})),
    ]
    df = spark.createDataFrame([(i, None, "q", 200, b) for i, b in bodies],
                               "response_id bigint, asked_at timestamp, question string, status_code int, body string")
    got = {r.response_id: (r.ok, r.target, r.query, r.explanation) for r in parse_envelopes(df).collect()}
    assert got[6] == got[7] == (False, None, None, None)
    assert got[1] == (True, "SQL", "SELECT 1", "")
    assert got[2] == (False, None, None, None)
    assert got[3] == (False, None, None, None)
    assert got[4] == (False, None, None, None)
    assert got[5] == (True, "cypher", "MATCH (n) RETURN n", 'café "q"\n')


def _py_flatten(rid, body):
    try:
        doc = json.loads(body)
    except ValueError:
        return []
    if doc.get("errors"):
        return []
    out = []
    for i, block in enumerate(doc.get("results") or []):
        cols = block.get("columns") or []
        for j, entry in enumerate(block.get("data") or []):
            for k, v in enumerate(entry.get("row") or []):
                if k < len(cols):
                    if v is None:
                        text = None
                    elif isinstance(v, str):
                        text = v
                    elif isinstance(v, (list, dict)):
                        text = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
                    else:
                        text = json.dumps(v)
                    out.append((rid, i, j, cols[k], text))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_graph_results_match_json_module(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = sorted(tuple(r) for r in flatten_graph_results(read_table(spark, folder, "graph_responses")).collect())
    rows = duckdb.sql(f"SELECT response_id, body FROM '{folder}/graph_responses.parquet'").fetchall()
    want = sorted(x for rid, body in rows for x in _py_flatten(rid, body))
    assert got == want


def test_graph_values_keep_their_text(spark):
    # A made-up reply with numbers that a JSON reader would write otherwise.
    row = '[2.50, 1e3, 12345678901234567890123456789012345678901234, {"z": 1.0, "a": [2.50, null]}, "x \\u00e9", null, true, "beyond"]'
    bodies = [f'{{"results": [{{"columns": ["a","b","c","d","e","f","g"], "data": [{{"row": {row}}}]}}], "errors": []}}',
              '{"results": [{"columns": ["a"], "data": [{"row": [NaN]}]}]}', '{"results": 5}', "[]", None,
              '{"results": [{"columns": ["a"], "data": [{"row": [1]}]}], "errors": [{"code": "x"}]}']
    df = spark.createDataFrame(list(enumerate(bodies)), "response_id bigint, body string")
    assert [tuple(r) for r in flatten_graph_results(df).collect()] == [
        (0, 0, 0, "a", "2.50"), (0, 0, 0, "b", "1e3"), (0, 0, 0, "c", "12345678901234567890123456789012345678901234"),
        (0, 0, 0, "d", '{"z":1.0,"a":[2.50,null]}'), (0, 0, 0, "e", "x é"), (0, 0, 0, "f", None), (0, 0, 0, "g", "true")]


def test_feed_reasons(spark):
    # Made-up feed messages for the test.
    good = {"txn_id": "t1", "from_account_id": "a1", "amount": "12.50", "txn_timestamp": "2026-09-29T10:00:00Z",
            "device_id": "d-1"}
    msgs = [
        (0, 1, None, "t0", None),
        (0, 2, None, "t1", '{"txn_id": "t1", "amount": 3'),
        (0, 3, None, "t1", json.dumps(good)),
        (0, 4, None, "t2", json.dumps({**good, "txn_id": "t2", "amount": "n/a"})),
        (0, 5, None, "t3", json.dumps({**good, "txn_id": "t3", "txn_timestamp": None})),
        (0, 6, None, "t4", json.dumps({**good, "txn_id": "t4", "amount": 7})),
    ]
    df = spark.createDataFrame(msgs, "msg_partition int, msg_offset bigint, received_at timestamp, msg_key string, "
                                     "payload string")
    reasons = {r.msg_offset: r.reason for r in feed_rejects(df).collect()}
    assert reasons == {1: "null_payload", 2: "malformed_json", 4: "bad_field", 5: "bad_field"}
    parsed = {r.msg_offset: r for r in parse_feed(df).collect()}
    assert str(parsed[3].amount) == "12.50" and str(parsed[6].amount) == "7.00"


def test_plain_query_guard():
    assert is_plain_query("SELECT 1")
    assert is_plain_query("  with x as (select 1) select * from x;")
    assert not is_plain_query("DROP TABLE silver_customer")
    assert not is_plain_query("SELECT 1; DROP TABLE t")
    assert not is_plain_query(None)


def test_graph_questions_route_to_operators():
    from txnsentry.plans.assistant import route_graph_query

    # Made-up graph query texts for the test.
    cases = {
        "MATCH (s)-[:TRANSACTED_WITH]->(m)-[:TRANSACTED_WITH]->(r) WITH m, count(DISTINCT s) AS i "
        "RETURN m LIMIT 15": ("money_mules", 15),
        "MATCH (c1)-[:OWNS]->(a)-[r:TRANSACTED_WITH]->(b)<-[:OWNS]-(c2) WHERE c1.country <> c2.country "
        "RETURN c1.name": ("cross_border_flows", None),
        "MATCH (a)-[r:TRANSACTED_WITH]->(b) WHERE r.txn_count >= 5 RETURN a LIMIT 25": ("high_velocity_pairs", 25),
        "MATCH (a)-[r1]->(b)-[r2]->(c)-[r3]->(a) WHERE a.account_id < b.account_id RETURN a LIMIT 20": ("rings", 20),
        "MATCH (a)-[r1]->(b)-[r2]->(c)-[r3]->(a) RETURN a LIMIT 20": (None, 20),
        "MATCH (n) RETURN labels(n)[0], count(*)": ("node_counts", None),
        "RETURN 1": (None, None),
    }
    for text, expected in cases.items():
        assert route_graph_query(text) == expected, text
