"""Properties of the result: shape, slot order, and independence from partitioning."""

from __future__ import annotations

import datetime as dt

import pytest

from newsmetrics.operators.articles import build_news
from newsmetrics.operators.metrics import build_daily_metrics, country_months

LOAD = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("name", ["daily_sums", "result_in_memory", "pub_date_parse",
                                  "late_arrival_profile", "rank_articles", "metrics_news_correlation"])
def test_results_independent_of_session_settings(spark, data_dir, name):
    from newsmetrics.operators import articles_sql as A
    from newsmetrics.operators import metrics_sql as M
    from newsmetrics.plans import jobs
    from tests.compare import assert_same

    sql = {"daily_sums": M.DAILY_SUMS_SQL, "result_in_memory": A.RESULT_SQL,
           "pub_date_parse": A.PUB_DATE_PARSE_SQL, "late_arrival_profile": M.LATE_ARRIVAL_PROFILE_SQL,
           "rank_articles": A.RANK_ARTICLES_SQL,
           "metrics_news_correlation": A.METRICS_NEWS_CORRELATION_SQL}[name]
    base = f"{data_dir}/sf0.01"
    saved = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(getattr(jobs, name)(spark, base), sql, base)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
