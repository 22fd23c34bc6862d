"""The three stored builds and the full refresh.

1. Daily metrics: watched countries, one calendar year, three daily sums.
2. News: archive articles of each metrics country-month that mention the
   country and a travel topic, read against the *stored* metrics.
3. Result: each metrics day's latest articles as column groups, read from
   both stored tables.

Each step replaces its table only after its rows are written, and a step
that fails stops the refresh before later steps run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from newsmetrics import schemas
from newsmetrics.config import MetricsParams, NewsParams, ResultParams, TableNames, key_bound
from newsmetrics.operators.articles import build_news
from newsmetrics.operators.enrich import build_result
from newsmetrics.operators.metrics import build_daily_metrics, country_months
from newsmetrics.plans.tables import ensure_namespace, ensure_table, replace_table
from newsmetrics.session import namespace_root
from newsmetrics.sources.archive import article_occurrences, pages_in_months


def prepare_namespaces(spark: SparkSession, tables: TableNames = TableNames()) -> None:
    """Create the namespaces of ``tables`` that do not exist yet, in a fresh folder."""
    for name in (tables.metrics, tables.news, tables.result):
        ns = name.rsplit(".", 1)[0]
        if not spark.catalog.databaseExists(ns):
            ensure_namespace(spark, ns, f"{namespace_root(spark)}/{ns}.db")


def load_daily_metrics(observations: DataFrame, tables: TableNames = TableNames(),
                       params: MetricsParams = MetricsParams()) -> int:
    """Build and store the daily metrics; return the stored row count.

    A kept row with a NULL country code fails the job before the stored
    table is touched.
    """
    spark = observations.sparkSession
    prepare_namespaces(spark, tables)
    ensure_table(spark, tables.metrics, schemas.DAILY_METRICS)
    metrics = build_daily_metrics(observations, params)
    return replace_table(metrics, tables.metrics, schemas.DAILY_METRICS)


def stored_keys(spark: SparkSession, tables: TableNames = TableNames()) -> DataFrame:
    """Country-months of the stored metrics: which archive months to read for which countries."""
    return country_months(spark.table(tables.metrics))


def load_news(pages: DataFrame, tables: TableNames = TableNames(),
              params: NewsParams = NewsParams(), load_time: dt.datetime | None = None,
              metrics_params: MetricsParams = MetricsParams()) -> int:
    """Build news from the stored metrics' country-months and store it; return the row count.

    Unusable archive bodies are skipped.  A matched article without an
    accepted publication time fails the job and the old table stays.
    """
    spark = pages.sparkSession
    prepare_namespaces(spark, tables)
    keys = stored_keys(spark, tables)
    # As many rows as the metrics have calendar months.
    months = [(r["year"], r["month"]) for r in keys.select("year", "month").distinct().collect()]
    news = build_news(article_occurrences(pages_in_months(pages, months)), keys, params, load_time,
                      key_bound(metrics_params))
    return replace_table(news, tables.news, schemas.NEWS)


def load_result(spark: SparkSession, tables: TableNames = TableNames(),
                params: ResultParams = ResultParams()) -> int:
    """Build the result from the stored metrics and news and store it; return the row count."""
    prepare_namespaces(spark, tables)
    ensure_table(spark, tables.result, schemas.result_schema(params.slots))
    result = build_result(spark.table(tables.metrics), spark.table(tables.news), params.slots)
    return replace_table(result, tables.result, schemas.result_schema(params.slots))


def full_refresh(observations: DataFrame, pages: DataFrame, tables: TableNames = TableNames(),
                 metrics_params: MetricsParams = MetricsParams(),
                 news_params: NewsParams = NewsParams(),
                 result_params: ResultParams = ResultParams(),
                 load_time: dt.datetime | None = None) -> DataFrame:
    """Metrics, then news from the stored metrics, then the result; return the stored result.

    One load time is used for the whole run (now, in UTC, when not given),
    so a rerun with the same inputs and time stores the same tables.
    """
    spark = observations.sparkSession
    when = load_time or utc_now()
    load_daily_metrics(observations, tables, metrics_params)
    load_news(pages, tables, news_params, when, metrics_params)
    load_result(spark, tables, result_params)
    return spark.table(tables.result)


def utc_now() -> dt.datetime:
    """The current UTC time, zone-less, to whole seconds."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
