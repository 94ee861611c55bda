"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept.  ``run`` applies
them all; each result is written as Parquet in the session's checkpoint folder and read again,
so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlens.llm import decontaminate, language, packing, repeats, simhash
from mintlens.llm.queries import vocabulary_file
from mintlens.session import materialize, scratch_path, small_side
from mintlens.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the languages that the labelled ones teach."""
    return language.keep_identified(docs, language.train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Rows that repeat both id and text are one document and give one row.  Rows without an id all stay.
    """
    groups = materialize(simhash.simhash_groups(docs))
    copies = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    again = groups.groupBy("doc_id", "fingerprint").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    if again.isEmpty():
        return kept
    again = small_side(again)
    once = kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(again, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings out of each text that already occur earlier in the corpus.

    A document of which nothing is left stays, with an empty text, and is packed as its end token.
    """
    return repeats.trim_repeats(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or edited."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenised documents into sequences of 1024 ids."""
    return packing.pack_documents(docs, vocabulary_file())


STAGES = [
    ("language ID", identify_languages),
    ("SimHash near-dedup", drop_near_copies),
    ("suffix-array dedup", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
