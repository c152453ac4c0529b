"""The layered refresh: bronze, silver, gold and graph tables under one storage root.

Each layer reads only what the previous layer stored, so a run stopped after
a layer resumes from the next one.  Every write replaces data and schema.
Graph tables are upserted: each run writes a new version folder and the
newest version is the current table.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.operators.dedup import drop_lineage
from txnsentry.operators.gold import as_of_timestamp, build_gold_tables
from txnsentry.operators.graph import TRANSFER_EDGE_COLUMNS, between_nodes, build_graph
from txnsentry.operators.feed import valid_messages
from txnsentry.operators.silver import silver_account, silver_customer, silver_merchant, silver_transaction
from txnsentry.operators.upsert import replace_transactions, upsert_edges, upsert_nodes
from txnsentry.plans.catalog import register_views
from txnsentry.session import COMPRESSION
from txnsentry.sources.layers import add_lineage, new_batch_id, read_layer, write_layer
from txnsentry.sources.schemas import SILVER_TRANSACTION, SOURCE_ORDER

LAYERS = ("bronze", "silver", "gold", "graph")
SILVER_TABLES = ("silver_customer", "silver_merchant", "silver_account", "silver_transaction")
GOLD_TABLES = ("gold_customer_features", "gold_account_features", "gold_transaction_pairs", "gold_merchant_risk")
NODE_TABLES = (("customer_nodes", "customer_id"), ("account_nodes", "account_id"), ("merchant_nodes", "merchant_id"))
EDGE_TABLES = ("owns_edges", "transfer_edges")


def _table_path(root: str, name: str) -> str:
    return os.path.join(root, name)


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table; the enriched transactions lie in one folder per day, which their schema describes."""
    path = _table_path(root, name)
    if name == "silver_transaction":
        return spark.read.schema(SILVER_TRANSACTION).parquet(path).select(*SILVER_TRANSACTION.fieldNames())
    return read_layer(spark, path)


def write_by_day(txn: DataFrame, path: str, replace_all: bool = True) -> None:
    """Store transactions in one folder per ``txn_date``, days of uneven size in files of even size.

    Without ``replace_all`` only the days that ``txn`` holds are replaced.
    """
    mode = "static" if replace_all else "dynamic"
    (txn.hint("rebalance", "txn_date").write.mode("overwrite").option("partitionOverwriteMode", mode)
     .option("compression", COMPRESSION).partitionBy("txn_date").parquet(path))


def _counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """table_name, row_count of the stored tables, read back after writing."""
    parts = [read_stored(spark, *os.path.split(p)).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_bronze(spark: SparkSession, sources: dict[str, DataFrame], root: str, batch_id: str | None = None,
                  ingested_at: dt.datetime | None = None) -> DataFrame:
    """Copy each source table to bronze_<name> with the run's lineage columns."""
    batch_id = batch_id or new_batch_id()
    ingested_at = ingested_at or dt.datetime.now(dt.timezone.utc)
    paths = {}
    for name in SOURCE_ORDER:
        path = _table_path(root, f"bronze_{name}")
        write_layer(add_lineage(sources[name], name, batch_id, ingested_at), path)
        paths[f"bronze_{name}"] = path
    return _counts(spark, paths)


def current_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The bronze transactions, replaced by the versions that increments have brought since the extract."""
    extract = read_layer(spark, _table_path(root, "bronze_fact_transaction"))
    if "bronze_txn_feed" not in _list_dirs(spark, root):
        return drop_lineage(extract)
    since = extract.agg(F.min("_ingested_at")).first()[0]
    feed = read_layer(spark, _table_path(root, "bronze_txn_feed"))
    return replace_transactions(drop_lineage(extract), valid_messages(feed.where(F.col("_ingested_at") >= F.lit(since)) if since else feed))


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Write the silver tables; later ones are built from the stored earlier ones."""
    customer, merchant, account = (drop_lineage(read_layer(spark, _table_path(root, f"bronze_{name}"))) for name in SOURCE_ORDER[:-1])

    def store(name: str, df: DataFrame) -> DataFrame:
        write_layer(df, _table_path(root, name))
        return read_stored(spark, root, name)

    customers = store("silver_customer", silver_customer(customer))
    merchants = store("silver_merchant", silver_merchant(merchant))
    accounts = store("silver_account", silver_account(account, customers))
    write_by_day(silver_transaction(current_transactions(spark, root), accounts, merchants), _table_path(root, "silver_transaction"))
    return _counts(spark, {name: _table_path(root, name) for name in SILVER_TABLES})


def build_gold(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    silver = {name: read_stored(spark, root, name) for name in SILVER_TABLES}
    gold = build_gold_tables(silver["silver_transaction"], silver["silver_customer"], silver["silver_account"],
                             silver["silver_merchant"], as_of_timestamp(as_of))
    paths = {}
    for name, df in gold.as_dict().items():
        write_layer(df, _table_path(root, name))
        paths[name] = _table_path(root, name)
    register_views({name: read_layer(spark, p) for name, p in paths.items()})
    return _counts(spark, paths)


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folder names of ``path`` on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest complete version folder of a graph table, or None on a first run."""
    base = _table_path(root, name)
    done = [d for d in _list_dirs(spark, base) if d.startswith("v=")]
    complete = [d for d in done if _has_success_marker(spark, os.path.join(base, d))]
    return os.path.join(base, complete[-1]) if complete else None


def _has_success_marker(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def export_graph(spark: SparkSession, root: str) -> DataFrame:
    """Upsert node tables, then edge tables between the upserted nodes; report rows per table."""
    gold = {name: read_layer(spark, _table_path(root, name)) for name in GOLD_TABLES}
    g = build_graph(gold["gold_customer_features"], gold["gold_account_features"],
                    gold["gold_transaction_pairs"], gold["gold_merchant_risk"], keep_dangling=True)
    fresh = g.as_dict()
    version = "v=" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    paths: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(_table_path(root, name), version)
        write_layer(df, path)
        paths[name] = path
        return read_layer(spark, path)

    nodes = {}
    for name, key in NODE_TABLES:
        previous = current_version(spark, root, name)
        merged = fresh[name] if previous is None else upsert_nodes(read_layer(spark, previous), fresh[name], key)
        nodes[name] = write(name, merged)

    accounts, customers = nodes["account_nodes"], nodes["customer_nodes"]
    prev_owns = current_version(spark, root, "owns_edges")
    new_owns = fresh["owns_edges"].join(customers.select("customer_id"), "customer_id", "left_semi").join(
        accounts.select("account_id"), "account_id", "left_semi").select(*fresh["owns_edges"].columns)
    owns = new_owns if prev_owns is None else upsert_nodes(read_layer(spark, prev_owns), new_owns,
                                                                  ["customer_id", "account_id"])
    write("owns_edges", owns)

    # An end may be a node of an earlier run, so edges are checked against the upserted nodes.
    prev_edges = current_version(spark, root, "transfer_edges")
    new_edges = fresh["transfer_edges"]
    if prev_edges is None:
        edges = between_nodes(new_edges, accounts)
    else:
        edges = upsert_edges(read_layer(spark, prev_edges), new_edges, accounts)
    write("transfer_edges", edges.select(*TRANSFER_EDGE_COLUMNS))
    register_views({name: read_layer(spark, p) for name, p in paths.items()})
    return _counts(spark, paths)


def refresh_all_layers(spark: SparkSession, sources: dict[str, DataFrame] | None, root: str, as_of=None,
                       start: str = "bronze") -> DataFrame:
    """Run the layers from ``start`` on; one row per written table: layer, table_name, row_count."""
    if start not in LAYERS:
        raise ValueError(f"start must be one of {LAYERS}")
    as_of = as_of_timestamp(as_of)
    steps = {
        "bronze": lambda: ingest_bronze(spark, sources, root),
        "silver": lambda: build_silver(spark, root),
        "gold": lambda: build_gold(spark, root, as_of),
        "graph": lambda: export_graph(spark, root),
    }
    out = None
    for layer in LAYERS[LAYERS.index(start):]:
        counts = steps[layer]().select(F.lit(layer).alias("layer"), "table_name", "row_count")
        out = counts if out is None else out.unionByName(counts)
    return out

