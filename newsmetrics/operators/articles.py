"""Travel news from archive articles: topic filter, country tagging and flattening.

An article's *text* is its whole JSON, keys and values, with escapes
decoded; matching is a plain, case-insensitive substring test on it, so
'Vitaly' names Italy and 'roast turkey' names Turkey, while 'Italian' does
not name Italy.  Lower-casing happens once per article, in the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmetrics.config import NewsParams
from newsmetrics.functions.jsonfields import (
    article_variant,
    canonical_json,
    long_field,
    raw_field_text,
    string_field,
    text_field,
)
from newsmetrics.functions.text import contains_any, lowered
from newsmetrics.functions.timeparse import parse_offset_time, wall_time
from newsmetrics.operators.common import broadcast_if_bounded

OCCURRENCE_KEY = ("fetch_id", "doc_index")

# A key set is bounded by (countries x months); above this many keys the tag
# join falls back to a shuffled join on the period.
MAX_BROADCAST_KEYS = 100_000


def with_text(occurrences: DataFrame) -> DataFrame:
    """Add ``text_lc``, the lower-cased article JSON every match runs against."""
    return occurrences.withColumn("text_lc", lowered("doc"))


def filter_topics(occurrences: DataFrame, params: NewsParams = NewsParams()) -> DataFrame:
    """Article occurrences whose text contains any topic term, ignoring case."""
    texts = occurrences if "text_lc" in occurrences.columns else with_text(occurrences)
    return texts.where(contains_any(F.col("text_lc"), params.topics))


def tag_articles(topical: DataFrame, keys: DataFrame, max_keys: int | None = None) -> DataFrame:
    """Pair each topical occurrence with each key country of its archive period that it names.

    ``keys`` holds (country_name, year, month), one row per country-month
    with metrics.  The period of an occurrence is the archive period it was
    fetched for, not the month of its publication date.  The key side is
    bounded by countries x months and is broadcast, so the article side is
    never shuffled; the join is a hash join on the period with the substring
    test as its residual condition.  ``max_keys`` is a bound known from the
    parameters (countries x months of the date range); without it the key
    side is counted first.
    """
    k = keys.select(
        F.col("country_name").alias("__country"),
        F.col("year").cast("int").alias("__year"),
        F.col("month").cast("int").alias("__month"),
        F.lower(F.col("country_name")).alias("__needle"),
    )
    if max_keys is not None and max_keys <= MAX_BROADCAST_KEYS:
        k = F.broadcast(k)
    else:
        k = broadcast_if_bounded(k, MAX_BROADCAST_KEYS)
    texts = topical if "text_lc" in topical.columns else with_text(topical)
    cond = ((texts["period_year"] == k["__year"]) & (texts["period_month"] == k["__month"])
            & texts["text_lc"].contains(k["__needle"]))
    tagged = texts.join(k, cond, "inner")
    return tagged.select(
        "fetch_id", "doc_index", F.col("__country").alias("country_name"),
        "period_year", "period_month", "article_id", "doc",
    )


def news_rows(tagged: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Flatten tagged articles to the seven news columns.

    author is ``byline.original``; published_at is ``pub_date`` converted
    to UTC (NULL when missing or not accepted); created_at is the load time,
    one value for the whole run.  Each article is parsed once; the fields
    are read from that parsed value.
    """
    created = (wall_time(load_time) if load_time is not None
               else F.current_timestamp().cast("timestamp_ntz"))
    parsed = tagged.select("country_name", article_variant(F.col("doc")).alias("__v"))
    v = F.col("__v")
    fields = parsed.select(
        "country_name",
        text_field(v, "$.abstract").alias("abstract"),
        text_field(v, "$.snippet").alias("snippet"),
        text_field(v, "$.byline.original").alias("author"),
        long_field(v, "$.word_count").alias("word_count"),
        string_field(v, "$.pub_date").alias("__pub_date"),
    )
    return fields.select(
        "country_name", "abstract", "snippet", "author", "word_count",
        parse_offset_time(F.col("__pub_date")).alias("published_at"),
        created.alias("created_at"),
    )


def build_news(occurrences: DataFrame, keys: DataFrame, params: NewsParams = NewsParams(),
               load_time: dt.datetime | None = None, max_keys: int | None = None) -> DataFrame:
    """Topic filter, tag with the metrics' country-months, flatten."""
    return news_rows(tag_articles(filter_topics(occurrences, params), keys, max_keys), load_time)


def _with_pub_date(frame: DataFrame, *keep: str) -> DataFrame:
    parsed = frame.select(*keep, article_variant(F.col("doc")).alias("__v"))
    v = F.col("__v")
    texts = parsed.select(*keep, raw_field_text(v, "$.pub_date").alias("pub_date"),
                          string_field(v, "$.pub_date").alias("__pub_date"))
    return texts.select(*keep, "pub_date",
                        parse_offset_time(F.col("__pub_date")).alias("published_at"))


def pub_date_parse(occurrences: DataFrame) -> DataFrame:
    """Every occurrence's raw pub_date with its UTC time and UTC day."""
    parsed = _with_pub_date(occurrences, "fetch_id", "doc_index")
    return parsed.select("fetch_id", "doc_index", "pub_date", "published_at",
                         F.to_date("published_at").alias("day"))


def news_date_quarantine(tagged: DataFrame) -> DataFrame:
    """Tagged pairs whose pub_date is missing or not an accepted time: these fail the news load."""
    parsed = _with_pub_date(tagged, "fetch_id", "doc_index", "article_id", "country_name")
    return parsed.where(F.col("published_at").isNull()).select(
        "fetch_id", "doc_index", "article_id", "country_name", "pub_date")


def topic_term_hits(occurrences: DataFrame, params: NewsParams = NewsParams()) -> DataFrame:
    """Per topic term: occurrences whose text contains it and distinct string _ids among them.

    One pass over the articles with one conditional count per term; a term
    without hits still gets its row.
    """
    texts = with_text(occurrences)
    terms = list(dict.fromkeys(params.topics))
    aggs = []
    for i, t in enumerate(terms):
        hit = F.col("text_lc").contains(F.lit(t.lower()))
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"__o{i}"))
        aggs.append(F.count_distinct(F.when(hit, F.col("article_id"))).alias(f"__a{i}"))
    one = texts.agg(*aggs)
    stacked = one.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("term"), F.col(f"__o{i}").alias("occurrences"),
                 F.col(f"__a{i}").alias("articles"))
        for i, t in enumerate(terms)])).alias("r"))
    return stacked.select("r.term", "r.occurrences", "r.articles")


def section_topic_breakdown(occurrences: DataFrame, params: NewsParams = NewsParams()) -> DataFrame:
    """Per archive section: occurrences, topic matches among them and their share."""
    texts = with_text(occurrences)
    hit = contains_any(F.col("text_lc"), params.topics)
    parsed = texts.select(article_variant(F.col("doc")).alias("__v"), hit.alias("__hit"))
    rows = parsed.select(string_field(F.col("__v"), "$.section_name").alias("section_name"), "__hit")
    agg = rows.groupBy("section_name").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count(F.when(F.col("__hit"), F.lit(1))).alias("topic_matches"),
    )
    return agg.withColumn("share", F.col("topic_matches").cast("double") / F.col("occurrences"))


def keyword_counts(occurrences: DataFrame) -> DataFrame:
    """Distinct articles per keyword (name, value) pair across the archive.

    Only occurrences with a string ``_id`` and keyword elements whose name
    and value are strings count; re-fetched copies count once.  The distinct
    count is planned as a two-level aggregation, so a very common keyword is
    spread over the article ids before its final count.
    """
    kws = occurrences.where(F.col("article_id").isNotNull()).select(
        "article_id", F.explode(F.try_variant_get(article_variant(F.col("doc")), "$.keywords",
                                                  "array<variant>")).alias("kw"))
    pairs = kws.select(
        "article_id",
        string_field(F.col("kw"), "$.name").alias("name"),
        string_field(F.col("kw"), "$.value").alias("value"),
    ).where(F.col("name").isNotNull() & F.col("value").isNotNull())
    return pairs.groupBy("name", "value").agg(F.count_distinct("article_id").alias("articles"))


def article_versions(occurrences: DataFrame) -> DataFrame:
    """One current occurrence per article id, with counts of copies and distinct versions.

    The current occurrence has the greatest fetched_at, then fetch_id, then
    doc_index.  Versions are compared as parsed JSON: each copy is
    re-serialized with sorted keys and hashed (SHA-256) so the distinct
    count shuffles fixed-size digests instead of whole articles.
    """
    with_digest = occurrences.where(F.col("article_id").isNotNull()).select(
        "article_id", "fetch_id", "doc_index", "fetched_at",
        F.unhex(F.sha2(canonical_json(F.col("doc")), 256)).alias("__digest"),
    )
    agg = with_digest.groupBy("article_id").agg(
        F.max(F.struct("fetched_at", "fetch_id", "doc_index")).alias("__cur"),
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("__digest").alias("versions"),
    )
    return agg.select(
        "article_id",
        F.col("__cur.fetch_id").alias("fetch_id"),
        F.col("__cur.doc_index").alias("doc_index"),
        F.col("__cur.fetched_at").alias("fetched_at"),
        "occurrences", "versions",
    )


def current_occurrences(occurrences: DataFrame) -> DataFrame:
    """Keep each article's current occurrence (as in ``article_versions``) and every id-less one."""
    cur = article_versions(occurrences).select(
        F.col("fetch_id").alias("__f"), F.col("doc_index").alias("__d"))
    with_id = occurrences.where(F.col("article_id").isNotNull())
    kept = with_id.join(cur, (with_id["fetch_id"] == cur["__f"]) & (with_id["doc_index"] == cur["__d"]),
                        "left_semi")
    return kept.unionByName(occurrences.where(F.col("article_id").isNull()))
