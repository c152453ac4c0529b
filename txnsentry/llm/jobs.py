"""Corpus jobs: each applies one operator to the tables in a folder and returns its whole result.

A folder holds one Parquet table per name: documents (doc_id, text, lang, source), pages
(page_id, url, html), conversations (conv_id, turn, role, text) and embeddings (vec_id,
embedding).  Vocabulary files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.llm import bpe, infilling, language, minhash, mixing, neighbours, packing, pages, repeats, token_counts

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
BYTE_DEFINITION = "byte_bpe_50k.json"


BATCH_BYTES = 8 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder.  Rows then reach Python in batches of bounded size, however long their texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the encoded and the decoded text of every document."""
    tokenizer = vocabulary(WORD_VOCABULARY)
    coded = bpe.decode(bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), tokenizer).drop("text"), tokenizer)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    rows = table(spark, folder, "pages").select("page_id", "url", "html")
    found = pages.extract(rows, pages.fit_weights(rows)).drop("html")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def count_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every paragraph of every document, from one encoding of each document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), vocabulary(BYTE_VOCABULARY))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, and the shards they go to."""
    mixed = mixing.mix(table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's main language, learned from the labelled documents that aren't held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(language.held_out(F.col("doc_id")), F.lit(False))
    model = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of exact and near copies that each document belongs to."""
    return minhash.near_duplicates(table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one holds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence of at most 1024 tokens that holds each piece of every document, and a checksum of the piece's ids."""
    pieces = packing.cut_pieces(table(spark, folder, "documents"), vocabulary(BYTE_DEFINITION))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for filling in its middle, with digests of the output and of the text restored from it."""
    out = infilling.rearrange(table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(infilling.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
