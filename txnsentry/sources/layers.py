"""Stored layers: lineage columns, whole-table writes and scans by path."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.session import COMPRESSION

DEFAULT_FORMAT = "parquet"


def new_batch_id() -> str:
    return uuid.uuid4().hex


def add_lineage(df: DataFrame, source: str, batch_id: str, ingested_at: dt.datetime) -> DataFrame:
    """Append ``_ingested_at``, ``_source_table`` and ``_batch_id``; one instant and id per run."""
    stamp = ingested_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return df.withColumns({
        "_ingested_at": F.lit(stamp).cast("timestamp"),
        "_source_table": F.lit(source),
        "_batch_id": F.lit(batch_id),
    })


def write_layer(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partition_by: list[str] | None = None) -> None:
    """Replace the data and schema stored at ``path``."""
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == DEFAULT_FORMAT:
        writer = writer.option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_layer(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    return spark.read.format(fmt).load(path)
