"""The corpus operators applied to a folder of tables.

Each function takes (spark, folder), where the folder holds ``documents.parquet``
(doc_id, text, lang, source, n_chars), ``labels.parquet`` (doc_id, quality,
toxic) and ``pages.parquet`` (page_id, url, html), and works on every document or
page and its whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, credentials, language_id, line_dedup, mixing, near_duplicates, page_text, quality_classifier,
               quality_rules, simhash, toxicity)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms.

    For every document whose id is divisible by 100, ``n_within`` counts the
    documents, itself included, within the search radius of its fingerprint.
    """
    found = simhash.materialize(
        simhash.fingerprint_documents(table(spark, folder, "documents")), "document-fingerprints")
    is_asked = F.col("id") % 100 == 0
    counts = simhash.count_within_radius(found.filter(is_asked), found)
    return (found.join(counts, "fingerprint", "left")
            .select(F.col("id").alias("doc_id"), *found.columns[1:], F.when(is_asked, F.col("n_within")).alias("n_within")))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in all documents."""
    return (credentials.find_credentials(table(spark, folder, "documents"))
            .withColumnRenamed("id", "doc_id").drop("text_hash"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    kept = line_dedup.drop_repeated_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of all documents and of what they decode to."""
    encoded = bpe.encode_documents(table(spark, folder, "documents"), bpe.read_vocabulary(), with_ids=False)
    return encoded.withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources at their target weights takes."""
    plan = mixing.plan_mix(table(spark, folder, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def rule_based_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of all documents and the verdict of the learned rules."""
    judged = quality_rules.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of the toxicity categories for all documents."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    known = toxicity.categorised_labels(docs, labels)
    chain = toxicity.fit_toxicity_chain(docs, known, [*toxicity.CATEGORY_WORDS, "toxic"])
    return (toxicity.score_toxicity(docs, chain).withColumnRenamed("id", "doc_id")
            .withColumnsRenamed({"toxic": "score", "flagged": "toxic"}))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a third of them is held out from training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality_classifier.fit_quality_model(docs, labels.filter(~held_out(3, 1)))
    return (quality_classifier.score_quality(docs, model).withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages of all documents; a quarter of them is held out from training."""
    docs = table(spark, folder, "documents")
    model = language_id.fit_language_model(docs.filter(~held_out(4, 2)))
    return (language_id.identify_languages(docs, model).withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return (near_duplicates.group_near_duplicates(table(spark, folder, "documents"))
            .withColumnRenamed("id", "doc_id"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without what the site puts around it."""
    found = page_text.extract_main_text(table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
