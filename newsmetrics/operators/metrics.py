"""Daily epidemic metrics: filter observations, sum per country and day, and derive views.

All operators take and return DataFrames.  Filters on country name and date
are plain column predicates, so they reach the Parquet scan as pushed
filters; sums run as partial (map-side) and final aggregation around one
shuffle on the group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmetrics.config import MetricsParams
from newsmetrics.operators.common import (
    broadcast_if_bounded,
    checked_long,
    checked_sum,
    checked_window_sum,
    latest_deliveries,
)

METRIC_KEYS = ("country_name", "country_code", "date")


def filter_countries_dates(observations: DataFrame, params: MetricsParams = MetricsParams()) -> DataFrame:
    """Rows whose country_name equals a listed name exactly and whose date is in range.

    'spain', 'Spain ' and 'España' are different names and are dropped, as
    are NULL names.  Repeats stay and measures are untouched.
    """
    return observations.where(
        F.col("country_name").isin(list(params.countries))
        & F.col("date").between(F.lit(params.date_from).cast("date"),
                                F.lit(params.date_to).cast("date")))


def daily_sums(filtered: DataFrame, *more: Column) -> DataFrame:
    """Sum confirmed cases, deaths and first vaccinations per country name, code and day.

    Confirmed and deceased totals are NULL when every value is NULL; the
    vaccination total is 0 then.  Negative corrections, repeated rows and all
    aggregation levels count.  A total outside the 64-bit range fails the job.
    A NULL country_code forms its own group.  ``more`` are further aggregates
    to return for each group.
    """
    return filtered.groupBy(*METRIC_KEYS).agg(
        checked_sum("new_confirmed", "new_confirmed").alias("total_new_confirmed"),
        checked_sum("new_deceased", "new_deceased").alias("total_new_deceased"),
        F.coalesce(checked_sum("new_persons_vaccinated", "new_persons_vaccinated"),
                   F.lit(0).cast("long")).alias("total_new_persons_vaccinated"),
        *more,
    )


def build_daily_metrics(observations: DataFrame, params: MetricsParams = MetricsParams()) -> DataFrame:
    """Filter then sum: the daily metrics of the watched countries."""
    return daily_sums(filter_countries_dates(observations, params))


def daily_metrics_latest(observations: DataFrame, params: MetricsParams = MetricsParams()) -> DataFrame:
    """Daily metrics counting only the latest delivery of each location-day.

    The date range is applied before picking the latest delivery (date is
    part of the location-day key, so this changes no result and prunes the
    scan); the country name of the latest delivery decides whether the
    location-day is kept.
    """
    in_range = observations.where(F.col("date").between(
        F.lit(params.date_from).cast("date"), F.lit(params.date_to).cast("date")))
    cols = ["loaded_at", "country_name", "country_code",
            "new_confirmed", "new_deceased", "new_persons_vaccinated"]
    latest = latest_deliveries(in_range.select("location_key", "date", *cols), cols)
    return daily_sums(filter_countries_dates(latest, params))


def located_deliveries(observations: DataFrame, locations: DataFrame,
                       params: MetricsParams = MetricsParams()) -> tuple[DataFrame, DataFrame]:
    """The latest delivery of each location-day in the date range, split by whether its location is known.

    Known rows carry the country and level of the location index, whatever the
    observation says, and are those of the watched countries.  Unknown rows have
    only their location key, date, load time and measures.
    """
    measures = ["new_confirmed", "new_deceased", "new_persons_vaccinated"]
    in_range = observations.where(F.col("date").between(
        F.lit(params.date_from).cast("date"), F.lit(params.date_to).cast("date")))
    latest = latest_deliveries(in_range.select("location_key", "date", "loaded_at", *measures))
    index = locations.select("location_key", "country_name", "country_code", "aggregation_level")
    watched = index.where(F.col("country_name").isin(list(params.countries)))
    return latest.join(watched, "location_key"), latest.join(index, "location_key", "left_anti")


def national_figures(located: DataFrame) -> DataFrame:
    """One figure per country, day and measure, with nobody counted at several geographic levels.

    Each total adds up the lowest aggregation level that has a value that day:
    the country's own figure, else its regions', else its areas'.  One
    aggregation with a partial step gathers all levels.  Without any value
    confirmed and deceased are NULL and vaccinated is 0.
    """
    def total(measure: str) -> Column:
        value = F.col(measure).cast("decimal(38,0)")
        levels = [F.sum(F.when(F.col("aggregation_level") == level, value)) for level in (0, 1, 2)]
        return checked_long(F.coalesce(*levels), measure)

    return located.groupBy(*METRIC_KEYS).agg(
        total("new_confirmed").alias("total_new_confirmed"),
        total("new_deceased").alias("total_new_deceased"),
        F.coalesce(total("new_persons_vaccinated"), F.lit(0).cast("long")).alias("total_new_persons_vaccinated"),
    )


def country_months(metrics: DataFrame) -> DataFrame:
    """Distinct (country_name, year, month) of the metrics' dates."""
    return metrics.select(
        "country_name",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
    ).distinct()


def metrics_by_date(metrics: DataFrame) -> DataFrame:
    """Daily metrics ordered by date, oldest first."""
    return metrics.orderBy("date")


def _by_country(order_col: str = "date") -> Window:
    return Window.partitionBy("country_name", "country_code").orderBy(F.unix_date(F.col(order_col)))


def rolling_7d(metrics: DataFrame) -> DataFrame:
    """Seven-calendar-day rolling sums of confirmed cases and deaths.

    The window covers date-6 through date by calendar day; missing days add
    nothing and are not filled; an all-NULL window gives NULL.  The window is
    partitioned by country, whose size is bounded by the number of days.
    """
    w = _by_country().rangeBetween(-6, 0)
    return metrics.select(
        *METRIC_KEYS,
        checked_window_sum(F.col("total_new_confirmed"), w, "confirmed").alias("confirmed_7d"),
        checked_window_sum(F.col("total_new_deceased"), w, "deceased").alias("deceased_7d"),
    )


def monthly(metrics: DataFrame) -> DataFrame:
    """Monthly totals per country name and code."""
    return metrics.groupBy(
        "country_name", "country_code",
        F.year("date").alias("year"), F.month("date").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("days"),
        checked_sum("total_new_confirmed", "confirmed").alias("confirmed"),
        checked_sum("total_new_deceased", "deceased").alias("deceased"),
        checked_sum("total_new_persons_vaccinated", "vaccinated").alias("vaccinated"),
    )


def cumulative(metrics: DataFrame) -> DataFrame:
    """Running totals by date per country name and code, NULLs counted as 0."""
    w = _by_country().rangeBetween(Window.unboundedPreceding, 0)

    def run(c: str):
        return checked_window_sum(F.coalesce(F.col(c), F.lit(0).cast("long")), w, c)

    return metrics.select(
        *METRIC_KEYS,
        run("total_new_confirmed").alias("cum_confirmed"),
        run("total_new_deceased").alias("cum_deceased"),
        run("total_new_persons_vaccinated").alias("cum_vaccinated"),
    )


def national_populations(locations: DataFrame) -> DataFrame:
    """Population of each country-level location (aggregation_level 0)."""
    return locations.where(F.col("aggregation_level") == 0).select(
        F.col("location_key").alias("__pop_key"), F.col("population"))


def per_capita(metrics: DataFrame, locations: DataFrame) -> DataFrame:
    """Daily confirmed cases and deaths per 100,000 residents of the country.

    Country-level locations form a fixed, small set, so that side is
    broadcast after its size is checked.
    """
    pops = broadcast_if_bounded(national_populations(locations))
    joined = metrics.join(pops, metrics["country_code"] == pops["__pop_key"], "left")
    pop = F.col("population")

    def rate(c: str):
        return F.when(pop != 0, F.col(c).cast("double") * F.lit(100000.0) / pop.cast("double"))

    return joined.select(
        *METRIC_KEYS, pop.alias("population"),
        rate("total_new_confirmed").alias("confirmed_per_100k"),
        rate("total_new_deceased").alias("deceased_per_100k"),
    )


def vaccination_coverage(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Share of each country's population given a first dose, by date.

    Uses the latest delivery of each national (level 0) location-day; the
    running sum is partitioned by location, whose size is bounded by days.
    """
    national = observations.where(F.col("aggregation_level") == 0).select(
        "location_key", "date", "loaded_at", "new_persons_vaccinated")
    latest = latest_deliveries(national, ["loaded_at", "new_persons_vaccinated"])
    w = (Window.partitionBy("location_key").orderBy(F.unix_date("date"))
         .rangeBetween(Window.unboundedPreceding, 0))
    cum = latest.select(
        "location_key", "date",
        checked_window_sum(F.coalesce(F.col("new_persons_vaccinated"), F.lit(0).cast("long")), w,
                           "vaccinated").alias("cum_vaccinated"))
    pops = broadcast_if_bounded(locations.select(
        F.col("location_key").alias("__pop_key"), "population"))
    joined = cum.join(pops, cum["location_key"] == pops["__pop_key"], "left")
    pop = F.col("population")
    return joined.select(
        "location_key", "date", "cum_vaccinated", pop.alias("population"),
        F.when(pop != 0, F.col("cum_vaccinated").cast("double") / pop.cast("double")).alias("coverage"),
    )


def level_consistency(observations: DataFrame) -> DataFrame:
    """National daily confirmed count against the sum of its regions, on days with both."""
    # The latest delivery counts even if it lacks a country code, so rows are filtered after it is found.
    latest = latest_deliveries(observations, ["loaded_at", "country_code", "aggregation_level", "new_confirmed"])
    latest = latest.where(F.col("country_code").isNotNull() & F.col("aggregation_level").isin(0, 1))
    lvl = F.col("aggregation_level")
    agg = latest.groupBy("country_code", "date").agg(
        F.count(F.when(lvl == 0, F.lit(1))).alias("__n0"),
        F.count(F.when(lvl == 1, F.lit(1))).alias("__n1"),
        checked_sum(F.when(lvl == 0, F.col("new_confirmed")), "national").alias("national_confirmed"),
        checked_sum(F.when(lvl == 1, F.col("new_confirmed")), "regions").alias("regions_confirmed"),
    )
    return agg.where((F.col("__n0") > 0) & (F.col("__n1") > 0)).select(
        "country_code", "date", "national_confirmed", "regions_confirmed",
        (F.col("national_confirmed") - F.col("regions_confirmed")).alias("difference"),
    )
