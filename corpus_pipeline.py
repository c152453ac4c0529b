"""Prepares a text corpus for training: a chain of stages, each stored before the next reads it.

Every stage takes the documents that the one before kept and returns documents with the same
columns; the last returns token ids.  Passing ``STAGES`` another order or fewer stages works
as long as the encoding comes last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.llm import bpe, language, minhash, mixing, repeats
from txnsentry.llm.jobs import WORD_VOCABULARY, table, vocabulary
from txnsentry.session import materialize

# A document stays if one language makes up at least this share of its words.
LEAST_SHARE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in which no language prevails."""
    found = language.identify(docs, language.fit(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SHARE)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of exact and near copies.

    Documents without an id stay unless their texts are equal.
    """
    copies = minhash.near_duplicates(docs).where("class_id != doc_id").select("doc_id").distinct()
    left = docs.join(copies, "doc_id", "left_anti")
    return left.withColumn("row_key", F.coalesce("doc_id", F.xxhash64("text"))).dropDuplicates(["row_key"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of which nothing is left goes.

    A character that loses some of its bytes is dropped.
    """
    cut = repeats.remove_repeats(docs)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(
        F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit("")))
    cut = cut.withColumn("text", text).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources reach their target weights; some are drawn twice."""
    return mixing.lay_out(mixing.mix(docs)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary(WORD_VOCABULARY)).drop("text")


STAGES = [
    ("identify languages", keep_known_languages),
    ("remove near copies", keep_one_of_each_group),
    ("cut repeated passages", cut_repeated_passages),
    ("mix sources", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
