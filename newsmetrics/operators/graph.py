"""Groups of archive article copies: connected components over shared ids and URLs.

Two occurrences are linked when they share a string ``_id`` or a string
``web_url``.  Each occurrence is linked to the least occurrence of each of
its keys, so a key shared by many copies gives one link per copy, never all
pairs of copies; the components of these links are the groups.

Scale: the per-key minimum is a partially aggregated groupBy, so a key held
by a third of all copies costs one row per map task before the shuffle;
joining it back onto the key's rows is a skewed join that adaptive execution
splits.  Rounds grow with the logarithm of the longest chain of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmetrics.functions.jsonfields import article_variant, string_field
from newsmetrics.operators.components import connected_components


def occurrence_keys(occurrences: DataFrame) -> DataFrame:
    """Edges (fetch_id, doc_index, key) for each string _id and web_url of an occurrence."""
    parsed = occurrences.select("fetch_id", "doc_index", "article_id",
                                article_variant(F.col("doc")).alias("__v"))
    with_url = parsed.select("fetch_id", "doc_index", "article_id",
                             string_field(F.col("__v"), "$.web_url").alias("web_url"))
    keys = F.array(
        F.when(F.col("article_id").isNotNull(), F.concat(F.lit("id:"), F.col("article_id"))),
        F.when(F.col("web_url").isNotNull(), F.concat(F.lit("url:"), F.col("web_url"))),
    )
    edges = with_url.select("fetch_id", "doc_index", F.explode(keys).alias("key"))
    return edges.where(F.col("key").isNotNull())


def connected_groups(edges: DataFrame) -> DataFrame:
    """Least member of each occurrence's component: (fetch_id, doc_index, label struct)."""
    node = F.struct(F.col("fetch_id").alias("f"), F.col("doc_index").alias("d"))
    edges = edges.select(node.alias("node"), "key").checkpoint()
    first = edges.groupBy("key").agg(F.min("node").alias("first"))
    roots = connected_components(edges.join(first, "key"), "node", "first")
    nodes = edges.select("node").distinct().join(roots, "node", "left")
    return nodes.select(F.col("node.f").alias("fetch_id"), F.col("node.d").alias("doc_index"),
                        F.coalesce("root", "node").alias("label"))


def duplicate_article_groups(occurrences: DataFrame) -> DataFrame:
    """Per occurrence with a string _id or web_url: its group's least member and the group size."""
    groups = connected_groups(occurrence_keys(occurrences))
    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    joined = groups.join(sizes, "label")
    return joined.select(
        "fetch_id", "doc_index",
        F.col("label.f").alias("group_fetch_id"), F.col("label.d").alias("group_doc_index"),
        "group_size",
    )
