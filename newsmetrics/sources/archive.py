"""The monthly news archive as a source of article occurrences.

The archive answers one request per (year, month, page) with a JSON envelope
whose ``response.docs`` array holds the articles.  Responses can be logged in
a table (``archive_pages``), landed as files ``<base>/<year>/<month>.json``,
or fetched on the executors; all three give the same page-shaped frame, and
``article_occurrences`` unnests any of them into one row per article.

Scale: a body is one row, so unnesting is parallel across pages; each page
must fit in an executor's memory, which an archive page does by design.  The
per-page work is a JVM ``from_json`` plus ``posexplode``; no row reaches the
driver.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmetrics import schemas
from newsmetrics.functions.jsonfields import (
    article_variant,
    is_good_response,
    response_docs,
    string_field,
)

PAGE_COLUMNS = ("fetch_id", "period_year", "period_month", "page", "fetched_at")


def _element_text(doc: Column) -> Column:
    # from_json hands object and array elements back as JSON text, but a
    # string element as its bare characters and a null element as NULL; give
    # both valid JSON.  Objects, the normal case, pass through untouched.
    wrapped = F.to_json(F.array(doc))
    as_string = F.substr(wrapped, F.lit(2), F.length(wrapped) - 2)
    return (F.when(doc.startswith("{") | doc.startswith("["), doc)
            .when(doc.isNull(), F.lit("null"))
            .when(article_variant(doc).isNull(), as_string)
            .otherwise(doc))


def article_occurrences(pages: DataFrame) -> DataFrame:
    """One row per element of ``response.docs`` of every usable response.

    Columns: fetch_id, period_year, period_month, page, fetched_at,
    doc_index (0-based position in the array), article_id (``_id`` when it
    is a JSON string, else NULL) and doc (the element's JSON text, non-ASCII
    characters written as themselves).  Unusable bodies give no rows; every
    fetch counts, so a re-fetched page repeats its articles.
    """
    exploded = pages.select(
        *PAGE_COLUMNS,
        F.posexplode(response_docs(F.col("body"))).alias("doc_index", "__doc"),
    )
    texts = exploded.select(*PAGE_COLUMNS, F.col("doc_index").cast("int").alias("doc_index"),
                            _element_text(F.col("__doc")).alias("doc"))
    return texts.select(
        *PAGE_COLUMNS, "doc_index",
        string_field(article_variant(F.col("doc")), "$._id").alias("article_id"),
        "doc",
    )


def pages_in_months(pages: DataFrame, months: Sequence[tuple[int, int]]) -> DataFrame:
    """Responses of the given (year, month) periods.

    The periods are constants, so the filter reaches the scan and the bodies of
    other periods are neither read nor parsed.
    """
    by_year: dict[int, list[int]] = {}
    for year, month in months:
        by_year.setdefault(year, []).append(month)
    wanted = [(F.col("period_year") == y) & F.col("period_month").isin(ms) for y, ms in by_year.items()]
    return pages.where(reduce(or_, wanted, F.lit(False)))


def response_summary(pages: DataFrame) -> DataFrame:
    """Per logged response: whether it is usable and how many articles it holds."""
    docs = response_docs(F.col("body"))
    return pages.select(
        *PAGE_COLUMNS, "status_code",
        is_good_response(F.col("body")).alias("good"),
        F.coalesce(F.size(docs), F.lit(0)).cast("long").alias("n_docs"),
    ).withColumn("n_docs", F.when(F.col("good"), F.col("n_docs")).otherwise(F.lit(0).cast("long")))


def period_paths(periods: DataFrame, base: str = "archive",
                 year_col: str = "period_year", month_col: str = "period_month") -> DataFrame:
    """Location of each period's archive, ``<base>/<year>/<month>.json``, month not padded.

    Only the path is built; credentials belong to the fetch function, never
    to a column.
    """
    return periods.select(
        F.col(year_col).alias("period_year"), F.col(month_col).alias("period_month"),
        F.format_string("%s/%d/%d.json", F.lit(base), F.col(year_col), F.col(month_col)).alias("path"),
    )


def read_landed_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive responses landed as files ``<base>/<year>/<month>.json``.

    Each file is one response (page 1 of its period); the period comes from
    the file path and the fetch time from the file's modification time.
    """
    raw = spark.read.text(f"{base.rstrip('/')}/*/*.json", wholetext=True)
    path = F.col("_metadata.file_path")
    return raw.select(
        F.xxhash64(path).alias("fetch_id"),
        F.regexp_extract(path, r"/([0-9]+)/[0-9]+\.json$", 1).cast("int").alias("period_year"),
        F.regexp_extract(path, r"/([0-9]+)\.json$", 1).cast("int").alias("period_month"),
        F.lit(1).alias("page"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(200).alias("status_code"),
        F.col("value").alias("body"),
    )


FetchFn = Callable[[int, int, int], tuple[int, str | None]]


def fetch_archive(periods: DataFrame, fetch: FetchFn, *, parallelism: int = 4,
                  retries: int = 2, backoff_seconds: float = 1.0) -> DataFrame:
    """Fetch each wanted (period_year, period_month, page) on the executors.

    ``fetch(year, month, page)`` returns ``(status_code, body)`` and owns the
    transport, its timeout and its credentials; nothing it raises is copied
    into the output, so a key in a URL never lands in a column.  A failed
    call is retried ``retries`` times and then logged with status 0 and a
    NULL body, which later steps treat as an unusable response.
    ``parallelism`` caps the number of concurrent callers.
    """
    if "page" not in periods.columns:
        periods = periods.withColumn("page", F.lit(1))
    wanted = (periods.select("period_year", "period_month", "page").distinct()
              .repartition(parallelism))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for y, m, p in zip(pdf["period_year"], pdf["period_month"], pdf["page"]):
                status, body = 0, None
                for attempt in range(retries + 1):
                    try:
                        status, body = fetch(int(y), int(m), int(p))
                        break
                    except Exception:
                        status, body = 0, None
                        if attempt < retries:
                            time.sleep(backoff_seconds * (2 ** attempt))
                out.append((int(y), int(m), int(p), pd.Timestamp.now(tz="UTC").tz_localize(None),
                            int(status), body))
            yield pd.DataFrame(out, columns=["period_year", "period_month", "page",
                                             "fetched_at", "status_code", "body"])

    fetched = wanted.mapInPandas(
        run, "period_year int, period_month int, page int, fetched_at timestamp_ntz, "
             "status_code int, body string")
    return fetched.select(
        F.xxhash64("period_year", "period_month", "page", "fetched_at").alias("fetch_id"),
        *[F.col(c) for c in ("period_year", "period_month", "page", "fetched_at",
                             "status_code", "body")],
    )


def conform_pages(pages: DataFrame) -> DataFrame:
    """Cast any page-shaped frame to the archive_pages schema."""
    return pages.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in schemas.ARCHIVE_PAGES.fields])
