"""Reading corpora and small steps that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmetrics.session import fresh_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """A stable fold number of a row, from the CRC-32 of its identifier as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the cluster's shared folder and read them back.

    This cuts the lineage, so several later steps read the same rows and a
    lost executor costs a re-read rather than a recomputation.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int, id_col: str = "doc_id") -> DataFrame:
    """About ``rows`` labelled documents at most, chosen by a hash of their identifiers.

    Only the chosen identifiers are broadcast, so texts are neither shuffled nor
    sorted.  Returns ``__id``, ``__label`` and the columns of ``docs``.
    """
    known = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label")).where("__id IS NOT NULL AND __label IS NOT NULL")
    total = known.count()
    if total > rows:
        known = known.where(F.pmod(F.xxhash64("__id"), F.lit(1 << 30)) < (rows << 30) // total)
    return docs.join(F.broadcast(known.dropDuplicates(["__id"])), F.col(id_col) == F.col("__id"))
