"""Data-quality views of the raw feeds: what the builds drop, repeat or cannot use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmetrics.functions.timeparse import lag_days
from newsmetrics.operators.common import checked_sum
from newsmetrics.sources.archive import response_summary

OBSERVATION_KEY = ("location_key", "date")


def quarantine_reason(observations: DataFrame) -> DataFrame:
    """Tag each observation with why it cannot be stored (NULL when it can).

    Only the required country columns are judged: 'country_name' when the
    name is NULL, else 'country_code' when the code is NULL.
    """
    reason = (F.when(F.col("country_name").isNull(), F.lit("country_name"))
              .when(F.col("country_code").isNull(), F.lit("country_code")))
    return observations.withColumn("reason", reason)


def split_quarantine(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with their reason, usable rows unchanged); together they are the input."""
    tagged = quarantine_reason(observations)
    bad = tagged.where(F.col("reason").isNotNull())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    return bad, good


def observation_duplicates(observations: DataFrame) -> DataFrame:
    """Location-days delivered more than once: deliveries, distinct versions, load span.

    Two aggregations, each with a map-side partial step: identical copies
    are collapsed into one row with a copy count before the first shuffle,
    and each map task sends one partial row per location-day before the
    second, so a location-day delivered a great many times never lands in
    one task whole.  A restated key differs in new_confirmed when its
    non-NULL values have different min and max.
    """
    cols = observations.columns
    versions = observations.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    agg = versions.groupBy(*OBSERVATION_KEY).agg(
        F.sum("__copies").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        (F.min("new_confirmed") != F.max("new_confirmed")).alias("__changed"),
    )
    return agg.where(F.col("deliveries") > 1).select(
        *OBSERVATION_KEY, "deliveries", "versions", "first_loaded_at", "last_loaded_at",
        F.coalesce(F.col("__changed"), F.lit(False)).alias("confirmed_changed"),
    )


def name_code_variants(observations: DataFrame) -> DataFrame:
    """(country_code, country_name) pairs of codes that carry two or more distinct names.

    Names compare exactly.  Pairs are counted first, so the per-code check
    runs on at most (codes x spellings) rows.
    """
    pairs = (observations.where(F.col("country_code").isNotNull() & F.col("country_name").isNotNull())
             .groupBy("country_code", "country_name").agg(F.count(F.lit(1)).alias("rows")))
    multi = (pairs.groupBy("country_code").agg(F.count(F.lit(1)).alias("__names"))
             .where(F.col("__names") >= 2).select(F.col("country_code").alias("__code")))
    return pairs.join(multi, pairs["country_code"] == multi["__code"], "left_semi")


def negative_corrections(observations: DataFrame) -> DataFrame:
    """Negative confirmed-case rows per country code and month: count, sum and minimum."""
    neg = observations.where(F.col("new_confirmed") < 0)
    return neg.groupBy(
        "country_code", F.year("date").alias("year"), F.month("date").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("negative_rows"),
        checked_sum("new_confirmed", "negative corrections").alias("negative_sum"),
        F.min("new_confirmed").alias("min_value"),
    )


def late_arrival_profile(observations: DataFrame, threshold_days: float = 7.0) -> DataFrame:
    """How late rows arrive per country code and month of the day they describe."""
    lag = lag_days(F.col("date"), F.col("loaded_at"))
    rows = observations.select("country_code", "date", lag.alias("lag_days"))
    return rows.groupBy(
        "country_code", F.year("date").alias("year"), F.month("date").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag_days") > threshold_days, F.lit(1))).alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"),
    )


def late_observations(observations: DataFrame, threshold_days: float = 7.0) -> DataFrame:
    """Rows delivered more than ``threshold_days`` after the start of their day."""
    lag = lag_days(F.col("date"), F.col("loaded_at"))
    return observations.select(
        "location_key", "date", "country_name", "loaded_at", lag.alias("lag_days"),
    ).where(F.col("lag_days") > threshold_days)


def orphan_observation_keys(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Observation location keys missing from the location index, with their row count and span.

    Observations are reduced to one row per key before the anti-join, so
    the join handles (distinct keys) rows on each side, not the raw feed.
    """
    per_key = observations.groupBy("location_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    index = locations.select(F.col("location_key").alias("__key"))
    return per_key.join(index, per_key["location_key"] == index["__key"], "left_anti")


def pages_to_refetch(pages: DataFrame) -> DataFrame:
    """Archive pages that never returned a usable response, with their last attempt."""
    summary = response_summary(pages)
    agg = summary.groupBy("period_year", "period_month", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("good").cast("int")).alias("__any_good"),
        F.max(F.struct("fetched_at", "fetch_id", "status_code")).alias("__last"),
    )
    return agg.where(F.col("__any_good") == 0).select(
        "period_year", "period_month", "page", "attempts",
        F.col("__last.status_code").alias("last_status"),
        F.col("__last.fetched_at").alias("last_fetched_at"),
    )


def period_response_counts(pages: DataFrame) -> DataFrame:
    """Per archive period: responses, usable responses, articles, non-200 statuses, last fetch."""
    summary = response_summary(pages)
    return summary.groupBy("period_year", "period_month").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("good"), F.lit(1))).alias("good_responses"),
        F.sum("n_docs").alias("articles"),
        F.count(F.when(F.col("status_code") != 200, F.lit(1))).alias("bad_status"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def archive_status(wanted: DataFrame, pages: DataFrame) -> DataFrame:
    """For each wanted (period_year, period_month): responses, usable ones, articles and a status.

    status is 'missing' without responses, 'failed' when none is usable,
    else 'ok'.  Periods that are not wanted are not reported.
    """
    counts = period_response_counts(pages).select(
        F.col("period_year").alias("__y"), F.col("period_month").alias("__m"),
        "responses", "good_responses", "articles")
    joined = wanted.join(counts, (wanted["period_year"] == counts["__y"])
                         & (wanted["period_month"] == counts["__m"]), "left")
    zero = F.lit(0).cast("long")
    responses = F.coalesce(F.col("responses"), zero)
    good = F.coalesce(F.col("good_responses"), zero)
    return joined.select(
        "period_year", "period_month",
        responses.alias("responses"), good.alias("good_responses"),
        F.coalesce(F.col("articles"), zero).alias("articles"),
        F.when(responses == 0, F.lit("missing")).when(good == 0, F.lit("failed"))
        .otherwise(F.lit("ok")).alias("status"),
    )
