"""Each query against a DuckDB statement of what it returns, on several table folders."""

from __future__ import annotations

import pytest

from newsmetrics.operators import articles_sql as A
from newsmetrics.operators import metrics_sql as M
from newsmetrics.plans import jobs
from tests.compare import assert_same

CASES = {
    "scan_observations": (jobs.scan_observations, M.SCAN_OBSERVATIONS_SQL),
    "filter_countries_dates": (jobs.filter_countries_dates, M.FILTER_COUNTRIES_DATES_SQL),
    "daily_sums": (jobs.daily_sums, M.DAILY_SUMS_SQL),
    "country_months": (jobs.country_months, M.COUNTRY_MONTHS_SQL),
    "metrics_rolling_7d": (jobs.metrics_rolling_7d, M.METRICS_ROLLING_7D_SQL),
    "metrics_monthly": (jobs.metrics_monthly, M.METRICS_MONTHLY_SQL),
    "metrics_cumulative": (jobs.metrics_cumulative, M.METRICS_CUMULATIVE_SQL),
    "per_capita_metrics": (jobs.per_capita_metrics, M.PER_CAPITA_METRICS_SQL),
    "vaccination_coverage": (jobs.vaccination_coverage, M.VACCINATION_COVERAGE_SQL),
    "level_consistency": (jobs.level_consistency, M.LEVEL_CONSISTENCY_SQL),
    "daily_metrics_latest": (jobs.daily_metrics_latest, M.DAILY_METRICS_LATEST_SQL),
    "name_code_variants": (jobs.name_code_variants, M.NAME_CODE_VARIANTS_SQL),
    "negative_corrections": (jobs.negative_corrections, M.NEGATIVE_CORRECTIONS_SQL),
    "observation_duplicates": (jobs.observation_duplicates, M.OBSERVATION_DUPLICATES_SQL),
    "late_arrival_profile": (jobs.late_arrival_profile, M.LATE_ARRIVAL_PROFILE_SQL),
    "orphan_observation_keys": (jobs.orphan_observation_keys, M.ORPHAN_OBSERVATION_KEYS_SQL),
    "filter_topics": (jobs.filter_topics, A.FILTER_TOPICS_SQL),
    "tag_articles": (jobs.tag_articles, A.TAG_ARTICLES_SQL),
    "pub_date_parse": (jobs.pub_date_parse, A.PUB_DATE_PARSE_SQL),
    "rank_articles": (jobs.rank_articles, A.RANK_ARTICLES_SQL),
    "top_articles": (jobs.top_articles, A.TOP_ARTICLES_SQL),
    "attach_nth_article": (jobs.attach_nth_article, A.ATTACH_NTH_ARTICLE_SQL),
    "result": (jobs.result_in_memory, A.RESULT_SQL),
    "mentions_monthly": (jobs.mentions_monthly, A.MENTIONS_MONTHLY_SQL),
    "multi_country_articles": (jobs.multi_country_articles, A.MULTI_COUNTRY_ARTICLES_SQL),
    "news_without_metrics": (jobs.news_without_metrics, A.NEWS_WITHOUT_METRICS_SQL),
    "days_without_news": (jobs.days_without_news, A.DAYS_WITHOUT_NEWS_SQL),
    "author_activity": (jobs.author_activity, A.AUTHOR_ACTIVITY_SQL),
    "top_news_days": (jobs.top_news_days, A.TOP_NEWS_DAYS_SQL),
    "metrics_news_correlation": (jobs.metrics_news_correlation, A.METRICS_NEWS_CORRELATION_SQL),
    "word_count_stats": (jobs.word_count_stats, A.WORD_COUNT_STATS_SQL),
    "topic_term_hits": (jobs.topic_term_hits, A.TOPIC_TERM_HITS_SQL),
    "section_topic_breakdown": (jobs.section_topic_breakdown, A.SECTION_TOPIC_BREAKDOWN_SQL),
    "keyword_counts": (jobs.keyword_counts, A.KEYWORD_COUNTS_SQL),
    "pages_to_refetch": (jobs.pages_to_refetch, A.PAGES_TO_REFETCH_SQL),
    "archive_status": (jobs.archive_status, A.ARCHIVE_STATUS_SQL),
    "period_paths": (jobs.period_paths, A.PERIOD_PATHS_SQL),
    "country_mentions_all": (jobs.country_mentions_all, A.COUNTRY_MENTIONS_ALL_SQL),
    "country_cooccurrence": (jobs.country_cooccurrence, A.COUNTRY_COOCCURRENCE_SQL),
    "archive_unnest_load": (jobs.archive_unnest_load, A.ARCHIVE_UNNEST_LOAD_SQL),
    "result_from_landed_archive": (jobs.result_from_landed_archive, A.RESULT_SQL),
    "archive_fetch_load": (jobs.archive_fetch_load, A.ARCHIVE_FETCH_LOAD_SQL),
    "national_figures_load": (jobs.national_figures_load, M.NATIONAL_FIGURES_SQL),
    "result_changes": (jobs.result_changes, A.RESULT_CHANGES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name, scale):
    job, sql = CASES[name]
    # The odd folder sits next to the scale folders, with nulls and repeated rows and keys.
    base = f"{data_dir}/{scale}"
    assert_same(job(spark, base), sql, base)


@pytest.mark.parametrize("name, sql", [("watchlist_extend", A.EXTENDED_RESULT_SQL), ("metrics_upsert_late", M.DAILY_SUMS_SQL)])
def test_stored_job_matches_sql(spark, data_dir, name, sql):
    base = f"{data_dir}/sf0.01"
    assert_same(getattr(jobs, name)(spark, base), sql, base)


def test_news_rows_match_sql(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    news = jobs._news(spark, base).drop("created_at")
    assert_same(news, A.NEWS_ROWS_SQL, base)


def test_archive_unnest_matches_sql(spark, data_dir):
    from newsmetrics.sources import archive, tables
    base = f"{data_dir}/sf0.01"
    occ = archive.article_occurrences(tables.read_archive_pages(spark, base)).drop("doc")
    assert_same(occ, A.ARCHIVE_UNNEST_SQL, base)
