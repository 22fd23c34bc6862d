"""Stored metrics, news and result tables that grow country by country.

All tables are partitioned by country name.  Adding countries writes the
partitions of those countries only; a ledger then records them as complete.  A
run that dies before that is repeated and overwrites its own partitions, so
nothing is ever stored twice and the files of other countries are not touched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsmetrics import schemas
from newsmetrics.config import MetricsParams, NewsParams, ResultParams, key_bound, months_in_range
from newsmetrics.operators.articles import build_news
from newsmetrics.operators.enrich import build_result
from newsmetrics.operators.metrics import country_months, daily_sums, filter_countries_dates
from newsmetrics.plans.tables import ensure_table, insert_batch, overwrite_partitions
from newsmetrics.sources.archive import article_occurrences, pages_in_months

BY_COUNTRY = ("country_name",)
LEDGER = T.StructType([T.StructField("country_name", T.StringType(), False)])


@dataclass(frozen=True)
class WatchlistTables:
    """Catalog names of the tables kept by country."""

    metrics: str = "watchlist.metrics"
    news: str = "watchlist.news"
    result: str = "watchlist.result"
    quarantine: str = "watchlist.quarantine"
    ledger: str = "watchlist.countries"


def watched_countries(spark: SparkSession, tables: WatchlistTables = WatchlistTables()) -> set[str]:
    """Countries whose rows are completely stored."""
    return {r[0] for r in spark.table(tables.ledger).distinct().collect()}


def add_countries(observations: DataFrame, pages: DataFrame, countries: Sequence[str],
                  tables: WatchlistTables = WatchlistTables(), params: MetricsParams = MetricsParams(),
                  news_params: NewsParams = NewsParams(), result_params: ResultParams = ResultParams(),
                  load_time: dt.datetime | None = None) -> list[str]:
    """Store metrics, news and result of countries that the tables lack; return those added.

    Tables are created when missing.  Names are compared exactly.  Observations
    without a country code go to the quarantine table and count nowhere.  News
    is read for the months in which an added country has metrics; an article
    that names several countries serves each.  Only the dates of ``params`` are
    used, not its countries.
    """
    spark = observations.sparkSession
    for name, schema in ((tables.metrics, schemas.DAILY_METRICS), (tables.news, schemas.NEWS),
                         (tables.result, schemas.result_schema(result_params.slots)), (tables.quarantine, schemas.OBSERVATIONS)):
        ensure_table(spark, name, schema, BY_COUNTRY, dynamic_partitions=True)
    ensure_table(spark, tables.ledger, LEDGER)
    new = sorted(set(countries) - watched_countries(spark, tables))
    if not new:
        return []
    params = replace(params, countries=tuple(new))
    rows = filter_countries_dates(observations, params)
    overwrite_partitions(rows.where("country_code IS NULL"), tables.quarantine)
    overwrite_partitions(schemas.conform(daily_sums(rows.where("country_code IS NOT NULL")), schemas.DAILY_METRICS), tables.metrics)

    added = F.col("country_name").isin(new)
    metrics = spark.table(tables.metrics).where(added)
    wanted = pages_in_months(pages, months_in_range(params.date_from, params.date_to))
    news = build_news(article_occurrences(wanted), country_months(metrics), news_params, load_time, key_bound(params))
    overwrite_partitions(schemas.conform(news, schemas.NEWS), tables.news)
    overwrite_partitions(build_result(metrics, spark.table(tables.news).where(added), result_params.slots), tables.result)
    insert_batch(spark.createDataFrame([(c,) for c in new], LEDGER), tables.ledger, LEDGER)
    return new
