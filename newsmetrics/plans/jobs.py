"""Ready-to-run jobs over a folder of input tables.

Every job takes a SparkSession and the folder holding ``observations``,
``locations`` and ``archive_pages`` as Parquet, runs one operator chain with
the default parameters and returns a DataFrame.  Jobs that store tables
return the stored table as read back from the catalog.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmetrics.functions.timeparse import wall_time
from newsmetrics import schemas
from newsmetrics.config import MetricsParams, NewsParams, ResultParams, TableNames, key_bound, months_in_range
from newsmetrics.operators import articles, enrich, metrics, newsviews, quality
from newsmetrics.operators.common import latest_deliveries
from newsmetrics.plans import landing, pipeline, tables, watchlist
from newsmetrics.sources import archive as archive_src
from newsmetrics.sources import tables as src


# ------------------------------------------------------------------ inputs

def _obs(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.read_observations(spark, base_dir)


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.read_archive_pages(spark, base_dir)


def _occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    return archive_src.article_occurrences(_pages(spark, base_dir))


def _wanted_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses of the months that can have metrics; no other period yields news."""
    params = MetricsParams()
    return archive_src.pages_in_months(_pages(spark, base_dir), months_in_range(params.date_from, params.date_to))


def _metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.build_daily_metrics(_obs(spark, base_dir))


def _tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    keys = metrics.country_months(_metrics(spark, base_dir))
    occurrences = archive_src.article_occurrences(_wanted_pages(spark, base_dir))
    return articles.tag_articles(articles.filter_topics(occurrences), keys,
                                 key_bound(MetricsParams()))


def _news(spark: SparkSession, base_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    return articles.news_rows(_tagged(spark, base_dir), load_time or pipeline.utc_now())


# ----------------------------------------------------------- observations

def scan_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six observation columns the metrics use, from every delivered row."""
    return src.scan_observations(_obs(spark, base_dir))


def filter_countries_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation rows of the watched countries (exact names) within the date range."""
    return metrics.filter_countries_dates(src.scan_observations(_obs(spark, base_dir)))


def daily_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily confirmed, deceased and first-dose sums per country name, code and day."""
    return _metrics(spark, base_dir)


def country_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country-months with metrics: which archive months to read for which countries."""
    return metrics.country_months(_metrics(spark, base_dir))


def metrics_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily metrics ordered by date, oldest first."""
    return metrics.metrics_by_date(_metrics(spark, base_dir))


def metrics_rolling_7d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-calendar-day rolling sums of confirmed cases and deaths."""
    return metrics.rolling_7d(_metrics(spark, base_dir))


def metrics_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals of the daily metrics per country name and code."""
    return metrics.monthly(_metrics(spark, base_dir))


def metrics_cumulative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals per country name and code, by date."""
    return metrics.cumulative(_metrics(spark, base_dir))


def per_capita_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily confirmed cases and deaths per 100,000 residents."""
    return metrics.per_capita(_metrics(spark, base_dir), src.read_locations(spark, base_dir))


def vaccination_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each country's population given a first dose, over time."""
    return metrics.vaccination_coverage(_obs(spark, base_dir), src.read_locations(spark, base_dir))


def level_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """National daily confirmed counts against the sum of their regions."""
    return metrics.level_consistency(_obs(spark, base_dir))


def daily_metrics_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily metrics counting only the latest delivery of each location-day."""
    return metrics.daily_metrics_latest(_obs(spark, base_dir))


def latest_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest delivery of every location-day, all columns."""
    obs = _obs(spark, base_dir)
    return latest_deliveries(obs).select(*obs.columns)


def name_code_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country codes whose rows carry more than one spelling of the name."""
    return quality.name_code_variants(_obs(spark, base_dir))


def negative_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative confirmed-case corrections per country code and month."""
    return quality.negative_corrections(_obs(spark, base_dir))


def observation_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location-days delivered more than once, copies versus restatements."""
    return quality.observation_duplicates(_obs(spark, base_dir))


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late rows arrive, per country code and month of their day."""
    return quality.late_arrival_profile(_obs(spark, base_dir))


def orphan_observation_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation location keys missing from the location index."""
    return quality.orphan_observation_keys(_obs(spark, base_dir), src.read_locations(spark, base_dir))


def approx_reporting_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reporting locations per country code and day, counted exactly.

    A location occurs on a day a few times at most, so the exact count shuffles
    little more than a sketch of each group would and has no error.
    """
    obs = _obs(spark, base_dir).where(F.col("country_code").isNotNull())
    return obs.groupBy("country_code", "date").agg(
        F.count_distinct("location_key").alias("locations_estimate"))


def observations_quarantine(spark: SparkSession, base_dir: str,
                            table: str = "raw.observations_quarantine",
                            usable: str = "raw.observations_usable") -> DataFrame:
    """Store observations lacking a required country column in a side table and return them.

    The other rows go on, unchanged, to the table ``usable``.
    """
    pipeline.prepare_namespaces(spark, TableNames(metrics=table, news=usable))
    bad, good = quality.split_quarantine(_obs(spark, base_dir))
    tables.replace_table(bad, table)
    tables.replace_table(good, usable)
    return spark.table(table)


# ---------------------------------------------------------------- archive

def archive_unnest_load(spark: SparkSession, base_dir: str, table: str = "raw.archive_articles") -> DataFrame:
    """Land the archive once as a period-partitioned article table and return it."""
    pipeline.prepare_namespaces(spark, TableNames(metrics=table))
    occ = _occurrences(spark, base_dir)
    tables.replace_table(occ, table, schemas.ARTICLES, partition_by=("period_year", "period_month"))
    return spark.table(table).select(*[f.name for f in schemas.ARTICLES.fields])


def _wanted_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive months in which any watched country has metrics."""
    return metrics.country_months(_metrics(spark, base_dir)).select(
        F.col("year").alias("period_year"), F.col("month").alias("period_month")).distinct()


def archive_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wanted archive month: responses, usable ones, articles and a status."""
    return quality.archive_status(_wanted_periods(spark, base_dir), _wanted_pages(spark, base_dir))


def archive_fetch_load(spark: SparkSession, base_dir: str, table: str = "raw.archive_responses") -> DataFrame:
    """Request every archive month that the metrics call for and log each response.

    The folder's archive files play the archive service.  The log starts empty.
    """
    pipeline.prepare_namespaces(spark, TableNames(news=table))
    tables.recreate_table(spark, table, landing.RESPONSES)
    landing.request_months(_wanted_periods(spark, base_dir), table, landing.file_service(src.read_archive_files(spark, base_dir)))
    return spark.table(table)


def pages_to_refetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive pages that never returned a usable response, with their last attempt."""
    return quality.pages_to_refetch(_pages(spark, base_dir))


def period_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive location of each wanted month, month not zero-padded."""
    wanted = metrics.country_months(_metrics(spark, base_dir)).select(
        F.col("year").alias("period_year"), F.col("month").alias("period_month")).distinct()
    return archive_src.period_paths(wanted)


def pub_date_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every article's raw publication time with its UTC time and day."""
    return articles.pub_date_parse(_occurrences(spark, base_dir))


def filter_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article occurrences whose text contains a travel topic term."""
    return articles.filter_topics(_occurrences(spark, base_dir)).select(
        "fetch_id", "doc_index", "period_year", "period_month", "article_id")


def topic_term_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences and distinct articles each topic term hits."""
    return articles.topic_term_hits(_occurrences(spark, base_dir))


def section_topic_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive section: occurrences and topic matches."""
    return articles.section_topic_breakdown(_occurrences(spark, base_dir))


def keyword_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct articles per keyword (name, value) across the archive."""
    return articles.keyword_counts(_occurrences(spark, base_dir))


def article_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current copy per article id, with counts of copies and versions."""
    return articles.article_versions(_occurrences(spark, base_dir))


def locations_as_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location record as JSON text, every field included."""
    loc = src.read_locations(spark, base_dir)
    return loc.select("location_key",
                      F.to_json(F.struct(*loc.columns), {"ignoreNullFields": "false"}).alias("json"))


# ------------------------------------------------------------------- news

def tag_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic-matching articles paired with the metrics countries of their month they name."""
    return _tagged(spark, base_dir).select(
        "fetch_id", "doc_index", "country_name", "period_year", "period_month", "article_id")


def news_date_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged articles whose publication time is missing or not accepted."""
    return articles.news_date_quarantine(_tagged(spark, base_dir))


def rank_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """News rows numbered per country and day, newest first."""
    return enrich.rank_articles(_news(spark, base_dir))


def top_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three latest news rows of each country and day."""
    return enrich.top_articles(_news(spark, base_dir), 3)


def attach_nth_article(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each metrics day with its latest news row (NULL when none)."""
    return enrich.attach_nth_article(_metrics(spark, base_dir), _news(spark, base_dir), 1)


def result_in_memory(spark: SparkSession, base_dir: str) -> DataFrame:
    """The result computed without storing anything."""
    return enrich.build_result(_metrics(spark, base_dir), _news(spark, base_dir), ResultParams().slots)


def result_declared_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """The result with slot word counts and times as text."""
    return enrich.result_declared_form(result_in_memory(spark, base_dir))


def mentions_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged pairs and distinct articles per country and archive month."""
    return newsviews.mentions_monthly(_tagged(spark, base_dir))


def approx_distinct_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct tagged articles per country and archive month."""
    return newsviews.approx_distinct_articles(_tagged(spark, base_dir))


def multi_country_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article occurrences tagged with two or more countries."""
    return newsviews.multi_country_articles(_tagged(spark, base_dir))


def news_without_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """News rows whose country has no metrics on their publication day."""
    return newsviews.news_without_metrics(_news(spark, base_dir), _metrics(spark, base_dir))


def days_without_news(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics days without any tagged travel news."""
    return newsviews.days_without_news(_metrics(spark, base_dir), _news(spark, base_dir))


def author_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """News rows, countries and publication span per byline."""
    return newsviews.author_activity(_news(spark, base_dir))


def top_news_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country's five days with the most travel news."""
    return newsviews.top_news_days(_news(spark, base_dir), 5)


def metrics_news_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country: correlation of daily cases with that day's news count."""
    return newsviews.metrics_news_correlation(_metrics(spark, base_dir), _news(spark, base_dir))


def word_count_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """News length statistics per country and publication month."""
    return newsviews.word_count_stats(_news(spark, base_dir))


def approx_word_count_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of news length per country."""
    return newsviews.approx_word_count_quantiles(_news(spark, base_dir))


def news_union_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """News built per archive period and concatenated, keeping every duplicate.

    A period can only yield news for metrics months, so the batches are the
    calendar months of the metrics date range; each batch reads only its
    period's responses, which the scan prunes by the period filter.
    """
    params = MetricsParams()
    keys = metrics.country_months(_metrics(spark, base_dir))
    pages = _pages(spark, base_dir)
    when = pipeline.utc_now()
    periods = months_in_range(params.date_from, params.date_to)
    batches = []
    for y, m in periods:
        part = archive_src.pages_in_months(pages, [(y, m)])
        batches.append(articles.build_news(archive_src.article_occurrences(part), keys, NewsParams(), when,
                                           key_bound(params)))
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def news_load_dedup(spark: SparkSession, base_dir: str, table: str = "raw.news_2020_dedup") -> DataFrame:
    """News from each article's current version only, stored in its own table."""
    pipeline.prepare_namespaces(spark, TableNames(news=table))
    keys = metrics.country_months(_metrics(spark, base_dir))
    occ = articles.current_occurrences(_occurrences(spark, base_dir))
    news = articles.build_news(occ, keys, NewsParams(), pipeline.utc_now(), key_bound(MetricsParams()))
    tables.replace_table(news, table, schemas.NEWS)
    return spark.table(table)


# ---------------------------------------------------------- stored builds

def daily_metrics_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the daily metrics table; return it."""
    names = TableNames()
    pipeline.load_daily_metrics(_obs(spark, base_dir), names)
    return spark.table(names.metrics)


def national_figures_load(spark: SparkSession, base_dir: str, table: str = "raw.national_figures_2020",
                          quarantine: str = "raw.unknown_locations") -> DataFrame:
    """Store one figure per country and day from latest deliveries, counting nobody at several levels.

    Latest deliveries of locations that the index lacks go to ``quarantine``.
    """
    pipeline.prepare_namespaces(spark, TableNames(metrics=table, news=quarantine))
    located, unknown = metrics.located_deliveries(_obs(spark, base_dir), src.read_locations(spark, base_dir))
    tables.replace_table(unknown, quarantine)
    tables.replace_table(metrics.national_figures(located), table, schemas.DAILY_METRICS)
    return spark.table(table)


def news_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store metrics, then build and store news from them; return the news table."""
    names = TableNames()
    pipeline.load_daily_metrics(_obs(spark, base_dir), names)
    pipeline.load_news(_pages(spark, base_dir), names, NewsParams(), pipeline.utc_now())
    return spark.table(names.news)


def result_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store metrics, news and the result; return the stored result."""
    names = TableNames()
    pipeline.load_daily_metrics(_obs(spark, base_dir), names)
    pipeline.load_news(_pages(spark, base_dir), names, NewsParams(), pipeline.utc_now())
    pipeline.load_result(spark, names)
    return spark.table(names.result)


def full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh metrics, news and result in order; return the stored result."""
    return pipeline.full_refresh(_obs(spark, base_dir), _pages(spark, base_dir))


def result_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored result's keys, totals and each slot's snippet and time."""
    full_refresh(spark, base_dir)
    return enrich.result_digest(spark.table(TableNames().result))


def row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the three stored tables after a refresh."""
    names = TableNames()
    full_refresh(spark, base_dir)
    return tables.row_counts(spark, [names.metrics, names.news, names.result])


def news_recreate_and_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop and recreate the news table empty, then append the new rows in one batch."""
    names = TableNames()
    pipeline.load_daily_metrics(_obs(spark, base_dir), names)
    tables.recreate_table(spark, names.news, schemas.NEWS)
    occurrences = archive_src.article_occurrences(_wanted_pages(spark, base_dir))
    news = articles.build_news(occurrences, pipeline.stored_keys(spark, names),
                               NewsParams(), pipeline.utc_now(), key_bound(MetricsParams()))
    tables.insert_batch(news, names.news, schemas.NEWS)
    return spark.table(names.news)


def drop_tables_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a scratch copy of the metrics, drop it and its namespace, and report what remains.

    Returns one row per dropped object with whether it still exists (always
    false); dropping a missing object again is not an error.
    """
    scratch = "cleanup_scratch.metrics"
    pipeline.prepare_namespaces(spark, TableNames(metrics=scratch))
    complete = _metrics(spark, base_dir).where(F.col("country_code").isNotNull())
    tables.replace_table(complete, scratch, schemas.DAILY_METRICS)
    tables.drop_table(spark, scratch)
    tables.drop_table(spark, scratch)
    tables.drop_namespace(spark, "cleanup_scratch")
    tables.drop_namespace(spark, "cleanup_scratch")
    rows = [("table", scratch, spark.catalog.tableExists(scratch)),
            ("namespace", "cleanup_scratch", spark.catalog.databaseExists("cleanup_scratch"))]
    return spark.createDataFrame(rows, "kind string, name string, exists boolean")


# ------------------------------------------------- mentions and duplicates

def country_mentions_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every indexed country each archive article names."""
    from newsmetrics.operators import mentions
    names = mentions.country_names(src.read_locations(spark, base_dir))
    return mentions.country_mentions(_occurrences(spark, base_dir), names)


def country_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles naming each pair of countries together."""
    from newsmetrics.operators import mentions
    occ = _occurrences(spark, base_dir)
    names = mentions.country_names(src.read_locations(spark, base_dir))
    return mentions.country_cooccurrence(mentions.country_mentions(occ, names), occ)


def duplicate_article_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of article copies linked by shared ids or URLs."""
    from newsmetrics.operators import graph
    return graph.duplicate_article_groups(_occurrences(spark, base_dir))


# ------------------------------------------------------------ incremental

DEFAULT_CUTOFF = dt.datetime(2021, 1, 1)


def metrics_upsert_late(spark: SparkSession, base_dir: str,
                        table: str = "raw.metrics_2020_upserted",
                        progress: str = "raw.load_progress") -> DataFrame:
    """Store metrics from rows loaded up to the cutoff, then merge the later rows in."""
    from newsmetrics.plans import incremental
    pipeline.prepare_namespaces(spark, TableNames(metrics=table, news=progress))
    obs = _obs(spark, base_dir)
    incremental.load_metrics_layer(obs, table, DEFAULT_CUTOFF)
    tables.drop_table(spark, progress)
    incremental.metrics_upsert(obs, table, progress, DEFAULT_CUTOFF)
    return incremental.current_metrics(spark, table)


def news_append_increment(spark: SparkSession, base_dir: str,
                          table: str = "raw.news_2020_appended",
                          progress: str = "raw.load_progress") -> DataFrame:
    """Store news from responses fetched up to the cutoff, then append the later ones."""
    from newsmetrics.plans import incremental
    pipeline.prepare_namespaces(spark, TableNames(metrics=table, news=progress))
    keys = metrics.country_months(_metrics(spark, base_dir))
    pages = _wanted_pages(spark, base_dir)
    when = pipeline.utc_now()
    bound = key_bound(MetricsParams())
    incremental.load_news_partitioned(pages, keys, table, DEFAULT_CUTOFF, when, max_keys=bound)
    tables.drop_table(spark, progress)
    incremental.news_append(pages, keys, table, progress, DEFAULT_CUTOFF, when, max_keys=bound)
    return spark.table(table).select(*[f.name for f in schemas.NEWS.fields])


def result_from_landed_archive(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """The result built from a landed, period-partitioned article table.

    Only responses that the table lacks are parsed and appended, so a repeated
    build parses nothing again; joining on the broadcast country-months lets
    Spark prune the scan to the wanted archive periods.  By default each input
    folder has a table of its own.
    """
    table = table or f"raw.landed_articles_{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:12]}"
    pipeline.prepare_namespaces(spark, TableNames(news=table))
    pages = _pages(spark, base_dir)
    landing.land_articles(pages, table)
    metrics_df = _metrics(spark, base_dir)
    keys = metrics.country_months(metrics_df)
    news = articles.build_news(landing.landed_articles(pages, table), keys, NewsParams(), pipeline.utc_now(), key_bound(MetricsParams()))
    return enrich.build_result(metrics_df, news, ResultParams().slots)


ADDED_COUNTRIES = ("France", "Germany")


def watchlist_extend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store metrics, news and result of the default countries, then add further ones; return the result."""
    names = watchlist.WatchlistTables()
    pipeline.prepare_namespaces(spark, TableNames(metrics=names.metrics))
    for name in (names.metrics, names.news, names.result, names.quarantine, names.ledger):
        tables.drop_table(spark, name)
    for countries in (MetricsParams().countries, ADDED_COUNTRIES):
        watchlist.add_countries(_obs(spark, base_dir), _pages(spark, base_dir), countries, names, load_time=pipeline.utc_now())
    return spark.table(names.result).select(*[f.name for f in schemas.RESULT.fields])


def result_changes(spark: SparkSession, base_dir: str, since: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Country-days whose result differs from the one built at ``since``, with figures before and after.

    The archive is parsed once; only its articles on a topic are kept for both builds.
    """
    topical = articles.filter_topics(archive_src.article_occurrences(_wanted_pages(spark, base_dir))).checkpoint()

    def build(observations: DataFrame, occurrences: DataFrame) -> DataFrame:
        figures = metrics.build_daily_metrics(observations)
        tagged = articles.tag_articles(occurrences, metrics.country_months(figures), key_bound(MetricsParams()))
        return enrich.build_result(figures, articles.news_rows(tagged, since), ResultParams().slots)

    obs = _obs(spark, base_dir)
    before = build(obs.where(F.col("loaded_at") <= wall_time(since)), topical.where(F.col("fetched_at") <= wall_time(since)))
    return enrich.result_changes(before, build(obs, topical))
