"""Each text operator applied to the landed tables of a folder.

Every function takes a session and the folder and returns the whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (decontaminate, exact_dedup, language, licenses, minhash, packing, phrases, repeats, sharding, simhash, toxicity,
               vector_codes)

BROADCAST_ROWS = 2_000_000


def _remainder(parts: int) -> Column:
    """Split of the documents by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits at most."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every tokenised document in training sequences of 1024 ids."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary_file())


def edited_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and an edited copy, and how alike they are."""
    return minhash.compare_edited(read_table(spark, folder, "documents"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = _remainder(3) == 1
    model = language.train_language_model(docs.where(~held_out))
    return language.identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of all documents with nearly equal bytes."""
    return sharding.balanced_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, whole or edited."""
    return decontaminate.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that also start earlier."""
    return repeats.remove_repeats(read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of all documents that state a licence."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = _remainder(5) == 0
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    if labels.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        labels = F.broadcast(labels)  # texts then stay where they are
    model = toxicity.train_toxicity_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Four bytes for every embedding, with the distance to what they stand for."""
    return vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words meet most often beyond chance."""
    return phrases.find_collocations(read_table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the one that stays of each."""
    return exact_dedup.copy_groups(read_table(spark, folder, "documents"))
