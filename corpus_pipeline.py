"""From raw documents to token files for training, in five stages.

Each stage takes (spark, documents, folder of tables) and returns the documents
it keeps; the last one returns what the token files hold.  ``run`` applies them
in order and writes each result to the cluster's shared folder before the next
stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmetrics.llm import decontaminate, mixing, near_duplicates, quality, token_files
from newsmetrics.llm.common import free_name, read_table, stored
from newsmetrics.llm.jobs import tokenizer_path
from newsmetrics.operators.common import broadcast_if_bounded
from newsmetrics.session import fresh_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose identifier is not among the dropped ones; null identifiers stay."""
    gone = stored(dropped.select(F.col("doc_id").alias("__gone")).distinct(), "dropped")
    return docs.join(broadcast_if_bounded(gone), F.col("doc_id") == F.col("__gone"), "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the co-trained quality classifier takes for bad ones.

    Labels come from the ``labels`` table; without labels of both kinds all
    documents stay.
    """
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    if not model.taught:
        return docs
    score = free_name(docs, "quality_score")
    return quality.score_quality(docs, model, score).where(F.col(score) >= 0.5).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least identifier of each group of near duplicates.

    Of rows that repeat an identifier one stays.  Rows without an identifier
    and texts without words are no duplicates of anything and stay.
    """
    groups = stored(near_duplicates.near_duplicates(docs), "near-groups")
    kept = _without(docs, groups.where("NOT kept"))
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return _without(kept, repeated).unionByName(again)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = decontaminate.find_contamination(docs, read_table(spark, folder, "benchmark"))
    return _without(docs, decontaminate.contamination_report(found).where("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share, in shuffled shards."""
    return mixing.mixed_documents(docs, mixing.mixing_plan(docs))


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the mix into token files, in its shuffled order, and list the documents they hold."""
    return token_files.read_digests(token_files.write_tokens(docs, fresh_dir(spark, "tokens"), tokenizer_path(), by_id=False))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
