"""Fill the stored archive: request missing months, log every response, and unnest new ones once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsmetrics import schemas
from newsmetrics.functions.jsonfields import response_docs
from newsmetrics.operators.common import broadcast_if_bounded
from newsmetrics.plans.tables import cluster_for_write, ensure_table, insert_batch
from newsmetrics.sources.archive import FetchFn, article_occurrences, fetch_archive

PERIOD = ("period_year", "period_month")

#: The log of archive requests: one row per period and answering file.
RESPONSES = T.StructType([
    T.StructField("period_year", T.IntegerType(), False),
    T.StructField("period_month", T.IntegerType(), False),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("good", T.BooleanType(), False),
    T.StructField("articles", T.LongType(), False),
])

#: Answers requests for (period_year, period_month) rows with rows of period_year, period_month, path and body.
#: A period may have any number of answers; without one its request counts as failed.
ArchiveService = Callable[[DataFrame], DataFrame]


def file_service(files: DataFrame) -> ArchiveService:
    """An archive service that answers from files, given as rows of ``path`` and ``content``.

    A period is answered by every file whose path ends in ``/<year>/<month>.json``,
    the month without leading zero.  Periods are broadcast, so the contents are
    read once and never shuffled; contents of other files are not passed on.
    """
    def answer(periods: DataFrame) -> DataFrame:
        wanted = periods.select(*PERIOD, F.format_string("%d/%d.json", *PERIOD).alias("__name"))
        found = files.join(broadcast_if_bounded(wanted), F.substring_index("path", "/", -2) == F.col("__name"))
        return found.where(F.endswith("path", F.concat(F.lit("/"), "__name"))).select(*PERIOD, "path", F.col("content").alias("body"))

    return answer


def http_service(fetch: FetchFn, base: str = "archive", **options) -> ArchiveService:
    """An archive service that calls ``fetch(year, month, page)`` on the executors; see ``fetch_archive``."""
    def answer(periods: DataFrame) -> DataFrame:
        pages = fetch_archive(periods, fetch, **options)
        path = F.format_string("%s/%d/%d.json", F.lit(base), *PERIOD)
        return pages.where(F.col("body").isNotNull()).select(*PERIOD, path.alias("path"), "body")

    return answer


def periods_due(wanted: DataFrame, log: DataFrame) -> DataFrame:
    """Wanted periods never requested, or with a request or file that never gave a usable response."""
    months = wanted.select(*PERIOD).distinct()
    files = log.groupBy(*PERIOD, "path").agg(F.max("good").alias("good"))
    # A request without an answer is settled once the period has a file.
    periods = files.groupBy(*PERIOD).agg(
        F.coalesce(F.bool_and(F.when(F.col("path").isNotNull(), F.col("good"))), F.lit(False)).alias("settled"))
    return months.join(periods.where("settled"), [*PERIOD], "left_anti")


def request_months(wanted: DataFrame, table: str, service: ArchiveService) -> int:
    """Request what is due for the wanted periods and log new responses; return how many periods were due.

    ``table`` is created when missing and only ever appended to.  A period
    without an answer is logged with a NULL path and body, a body that holds no
    articles as not good; both are due again next time and never stop the run.
    Responses that the log already has are not logged again.
    """
    spark = wanted.sparkSession
    ensure_table(spark, table, RESPONSES)
    # The requests are fixed before the table they derive from is appended to.
    due = periods_due(wanted, spark.table(table)).checkpoint()
    n = due.count()
    if n == 0:
        return 0
    answers = service(due)
    docs = response_docs(F.col("body"))
    read = answers.select(*PERIOD, "path", "body", F.coalesce(F.size(docs), F.lit(-1)).alias("__size"))
    rows = read.select(*PERIOD, "path", "body", (F.col("__size") >= 0).alias("good"),
                       F.greatest("__size", F.lit(0)).cast("long").alias("articles")).checkpoint()
    silent = due.join(rows.select(*PERIOD).distinct(), [*PERIOD], "left_anti").select(
        *PERIOD, F.lit(None).cast("string").alias("path"), F.lit(None).cast("string").alias("body"),
        F.lit(False).alias("good"), F.lit(0).cast("long").alias("articles"))
    # Bodies are compared by digest: months can be tens of megabytes long.
    key = F.sha2(F.to_json(F.struct(*PERIOD, "path", F.sha2("body", 256).alias("body"))), 256)
    known = spark.table(table).select(key.alias("__key")).distinct()
    fresh = rows.unionByName(silent).withColumn("__key", key).join(known, "__key", "left_anti").drop("__key")
    if not fresh.isEmpty():
        insert_batch(fresh, table, RESPONSES)
    return n


def logged_pages(log: DataFrame) -> DataFrame:
    """The usable responses of a request log in the form that ``article_occurrences`` reads."""
    return log.where("good").select(
        F.xxhash64(*PERIOD, "path", "body").alias("fetch_id"), *PERIOD, F.lit(1).alias("page"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(200).alias("status_code"), "body")


def land_articles(pages: DataFrame, table: str) -> None:
    """Append the articles of responses that ``table`` does not hold yet.

    The table is partitioned by archive period.  A second call with the same
    responses appends nothing; only responses without articles are parsed again.
    """
    spark = pages.sparkSession
    ensure_table(spark, table, schemas.ARTICLES, PERIOD)
    landed = spark.table(table).select("fetch_id").distinct().checkpoint()
    fresh = article_occurrences(pages.join(landed, "fetch_id", "left_anti"))
    insert_batch(cluster_for_write(fresh, PERIOD), table, schemas.ARTICLES)


def landed_articles(pages: DataFrame, table: str) -> DataFrame:
    """The landed articles of the given responses; those of responses no longer given are left out."""
    landed = pages.sparkSession.table(table)
    gone = landed.select("fetch_id").distinct().join(pages.select("fetch_id"), "fetch_id", "left_anti").checkpoint()
    return landed.join(broadcast_if_bounded(gone), "fetch_id", "left_anti")
