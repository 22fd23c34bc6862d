"""Results that must not depend on the session time zone, and bodies that are not one JSON object."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsmetrics.functions.jsonfields import is_good_response
from newsmetrics.functions.timeparse import lag_days, wall_time
from newsmetrics.operators.metrics import level_consistency


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_wall_time_and_lag(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        loaded = dt.datetime(2021, 3, 14, 2, 30)  # skipped by clocks in Los Angeles
        row = spark.range(1).select(wall_time(loaded).cast("string").alias("t"), lag_days(F.lit("2021-03-07").cast("date"), wall_time(loaded)).alias("lag")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.t == "2021-03-14 02:30:00" and row.lag == pytest.approx(7 + 2.5 / 24, abs=1e-9)


def test_only_one_whole_json_object_is_a_good_body(spark):
    good = '{"response": {"docs": [{"a": 1}]}}'
    bodies = [good, f" {good}\n", f"{good}<html>", good + good, f"{good},{good}", f"[{good}]", f"{good}] junk", f"{good}}} junk", f"{good}]}}", '{"response": {}}', "", None, good[:-3]]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    assert [r[0] for r in rows.where(is_good_response(F.col("body"))).collect()] == [0, 1]


def test_latest_delivery_without_country_code_hides_the_older_one(spark):
    day, t = dt.date(2020, 5, 1), dt.datetime(2020, 5, 2)
    rows = [("ES", day, t, "ES", 0, 5), ("ES", day, t + dt.timedelta(1), None, 0, 6), ("ES_A", day, t, "ES", 1, 5)]
    obs = spark.createDataFrame(rows, "location_key string, date date, loaded_at timestamp_ntz, country_code string, aggregation_level int, new_confirmed long")
    assert level_consistency(obs).count() == 0
