"""Ready-to-run corpus jobs over a folder of tables, each taking (spark, folder).

Every job reads the whole ``documents`` table (and ``labels`` or ``benchmark``)
and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmetrics.llm import (alignment, backoff_lm, decontaminate, exact_duplicates, language, licenses, mixing,
                             near_duplicates, quality, simhash, token_files, toxicity)
from newsmetrics.llm.common import fold, read_table
from newsmetrics.session import fresh_dir

TOKENIZER = "byte_bpe_50k.json"
OTHER_TOKENIZER = "piece_bpe_32k.model"


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; labels of a fifth of the documents are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and describe what they hold."""
    files = token_files.write_tokens(read_table(spark, folder, "documents"), fresh_dir(spark, "tokens"), tokenizer_path())
    return token_files.read_digests(files)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, and the resulting decision."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model).select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model learned from nine tenths of them."""
    held_out = fold(F.col("doc_id"), 10) == 0
    counted = backoff_lm.count_ngrams(read_table(spark, folder, "documents"), ~held_out)
    scored = backoff_lm.score_texts(counted).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(counted.weights.total).cast("long").alias("train_tokens"), "base_score", "score")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat benchmark passages, and how much of them is affected."""
    found = decontaminate.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return decontaminate.contamination_report(found)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix of all sources at their target weights."""
    return mixing.mixing_plan(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; the languages of a quarter of them are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = language.identify_language(docs, language.learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licenses.license_report(licenses.scan_licenses(read_table(spark, folder, "documents")))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents, of which the newest (largest identifier) stays."""
    return exact_duplicates.exact_duplicates(read_table(spark, folder, "documents"), keep="largest")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits."""
    return simhash.similar_fingerprints(read_table(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match on each document."""
    return alignment.align_tokenizers(read_table(spark, folder, "documents"), tokenizer_path(), tokenizer_path(OTHER_TOKENIZER))
