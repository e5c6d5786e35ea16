"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before kept. :func:`run` writes
every stage as a table in the shared checkpoint folder and reads it again, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import bpe, language_id, line_dedup, mixing, near_duplicates, queries
from folio.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, folder: str,
                      model: language_id.LanguageModel | None = None) -> DataFrame:
    """Drop documents that are in no language."""
    return language_id.drop_unidentified(docs, model)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that ten or more documents share, and documents of which nothing is left."""
    kept = line_dedup.drop_repeated_lines(docs).filter(F.btrim("text", F.lit(line_dedup.BLANKS)) != "")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn every text into token ids."""
    return bpe.encode_documents(docs, bpe.read_vocabulary()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix),
    ("tokenization", encode),
]


def run(spark: SparkSession, folder: str, language_model: language_id.LanguageModel | None = None) -> DataFrame:
    """All stages over the documents of ``folder``; returns the encoded corpus.

    Without ``language_model`` one is learned from the documents that name their language.
    """
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        given = {"model": language_model} if stage is identify_language else {}
        docs = materialize(stage(spark, docs, folder, **given), name.replace(" ", "-"))
    return docs
