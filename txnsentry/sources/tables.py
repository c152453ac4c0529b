"""Reading the source extract: one Parquet table per name in a folder."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnsentry.session import ensure_utc
from txnsentry.sources.schemas import ALL_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def table_glob(folder: str, name: str) -> str:
    """A path pattern matching exactly the table's file; file streams need a pattern or a folder."""
    return os.path.join(folder, "{" + f"{name}.parquet" + "}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with its declared schema.

    The declared schema keeps column order and types stable whatever the
    writer chose, and lets Parquet prune columns and push filters down.
    """
    ensure_utc(spark)
    schema = ALL_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Sources:
    """The four source tables of one extract."""

    customer: DataFrame
    merchant: DataFrame
    account: DataFrame
    transaction: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.customer,
            "dim_merchant": self.merchant,
            "dim_account": self.account,
            "fact_transaction": self.transaction,
        }


def read_sources(spark: SparkSession, folder: str) -> Sources:
    return Sources(
        customer=read_table(spark, folder, "dim_customer"),
        merchant=read_table(spark, folder, "dim_merchant"),
        account=read_table(spark, folder, "dim_account"),
        transaction=read_table(spark, folder, "fact_transaction"),
    )
