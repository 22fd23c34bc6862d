"""A small hand-worked case through metrics, news and result, stored and in memory."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from newsmetrics import schemas
from newsmetrics.config import TableNames
from newsmetrics.operators.articles import build_news
from newsmetrics.operators.metrics import build_daily_metrics, country_months
from newsmetrics.plans import pipeline
from newsmetrics.sources.archive import article_occurrences

D = dt.date
LOADED = dt.datetime(2021, 1, 5)

# Invented observations; the last five rows must be filtered out.
OBS = [
    ("Greece", "GR", D(2020, 1, 1), 1, 0, 0),
    ("Italy", "IT", D(2020, 2, 29), 4, 0, None),
    ("Italy", "IT", D(2020, 3, 1), None, None, None),
    ("Spain", "ES", D(2020, 3, 1), 10, 1, None),
    ("Spain", "ES", D(2020, 3, 1), 5, None, None),
    ("Spain", "ES", D(2020, 3, 2), -3, 0, 7),
    ("Turkey", "TR", D(2020, 12, 31), 9, 2, 100),
    ("Spain", "ES", D(2019, 12, 31), 99, 9, 9),
    ("Spain", "ES", D(2021, 1, 1), 99, 9, 9),
    ("spain", "ES", D(2020, 3, 1), 99, 9, 9),
    ("France", "FR", D(2020, 3, 1), 99, 9, 9),
    (None, "XX", D(2020, 3, 1), 99, 9, 9),
]


def article(label, abstract, section, pub_date, author="By A"):
    # Invented article records in the archive's shape.
    return {"abstract": abstract, "snippet": label, "section_name": section, "pub_date": pub_date,
            "byline": {"original": author}, "word_count": 100, "_id": f"id-{label}",
            "web_url": f"https://news.example/{label}"}


MARCH = [
    article("a1", "Travel in Spain", "World", "2020-03-01T08:00:00+0000"),
    article("a2", "SPAIN and Italy lose tourism", "World", "2020-03-01T09:00:00+0000"),
    article("a3", "Spain closes hotels", "Travel", "2020-03-01T12:00:00+02:00", author=None),
    article("a4", "Travelers leave Spain", "World", "2020-03-01T11:00:00Z"),
    article("a5", "Spain travel ban", "World", "2020-03-01T23:30:00-0500"),
    article("a6", "Vitaly travels", "World", "2020-03-01T07:00:00+0000"),
    article("a7", "Spain votes", "World", "2020-03-01T13:00:00+0000"),
    article("a8", "Italian tourism", "World", "2020-03-01T14:00:00+0000"),
    article("a9", "Greece tourism", "World", "2020-01-01T15:00:00+0000"),
    article("a10", "Spain travel tips", "World", "2020-03-15T08:00:00+0000"),
]
DECEMBER = [article("a11", "Holiday travel and roast turkey", "Food", "2020-12-31T08:00:00+0000")] * 2


def envelope(docs):
    return json.dumps({"status": "OK", "response": {"docs": docs, "meta": {"hits": len(docs)}}})


PAGES = [
    (1, 2020, 1, 1, dt.datetime(2020, 2, 1), 200, '{"fault": 1}'),
    (2, 2020, 2, 1, dt.datetime(2020, 3, 1), 200, "<html>"),
    (3, 2020, 3, 1, dt.datetime(2020, 4, 1), 200, envelope(MARCH)),
    (4, 2020, 12, 1, dt.datetime(2021, 1, 1), 200, envelope(DECEMBER)),
]

EXPECTED = {
    ("Greece", D(2020, 1, 1)): (1, 0, 0, [None, None, None]),
    ("Italy", D(2020, 2, 29)): (4, 0, 0, [None, None, None]),
    ("Italy", D(2020, 3, 1)): (None, None, 0, ["a2", "a6", None]),
    ("Spain", D(2020, 3, 1)): (15, 1, 0, ["a4", "a3", "a2"]),
    ("Spain", D(2020, 3, 2)): (-3, 0, 7, ["a5", None, None]),
    ("Turkey", D(2020, 12, 31)): (9, 2, 100, ["a11", "a11", None]),
}


def _observations(spark):
    rows = [(f"K{i}", d, code, name, 0, c, dead, None, None, vac, None, LOADED)
            for i, (name, code, d, c, dead, vac) in enumerate(OBS)]
    return spark.createDataFrame(rows, schemas.OBSERVATIONS)


def _pages(spark):
    return spark.createDataFrame(PAGES, schemas.ARCHIVE_PAGES)


def _check(result):
    got = {(r["country_name"], r["date"]): (r["total_new_confirmed"], r["total_new_deceased"],
                                            r["total_new_persons_vaccinated"],
                                            [r["news_1_snippet"], r["news_2_snippet"], r["news_3_snippet"]])
           for r in result.collect()}
    assert got == EXPECTED
    assert result.count() == len(EXPECTED)


def test_golden_stored_refresh_twice(spark):
    names = TableNames(metrics="golden_raw.metrics", news="golden_raw.news", result="golden_res.result")
    when = dt.datetime(2024, 1, 1)
    first = pipeline.full_refresh(_observations(spark), _pages(spark), names, load_time=when)
    _check(first)
    snapshot = {n: sorted(map(tuple, spark.table(n).collect()), key=repr)
                for n in (names.metrics, names.news, names.result)}
    pipeline.full_refresh(_observations(spark), _pages(spark), names, load_time=when)
    again = {n: sorted(map(tuple, spark.table(n).collect()), key=repr)
             for n in (names.metrics, names.news, names.result)}
    assert again == snapshot
    news = spark.table(names.news)
    assert {r["created_at"] for r in news.collect()} == {when}
    assert news.where("snippet = 'a3'").first()["author"] is None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_overflow_fails(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        big = 2 ** 62
        rows = [(f"K{i}", D(2020, 3, 1), "ES", "Spain", 0, big, 0, None, None, 0, None, LOADED) for i in range(3)]
        with pytest.raises(Exception, match="64-bit"):
            build_daily_metrics(spark.createDataFrame(rows, schemas.OBSERVATIONS)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_bad_publication_time_fails_news_load_and_keeps_old_table(spark):
    names = TableNames(metrics="golden_bad.metrics", news="golden_bad.news", result="golden_bad.result")
    when = dt.datetime(2024, 1, 1)
    pipeline.full_refresh(_observations(spark), _pages(spark), names, load_time=when)
    before = sorted(map(tuple, spark.table(names.news).collect()), key=repr)
    # Invented article whose publication time has no offset, which the load must refuse.
    bad = article("b1", "Spain travel", "World", "2020-03-01T08:00:00")
    pages = spark.createDataFrame(PAGES + [(5, 2020, 3, 2, dt.datetime(2020, 4, 2), 200, envelope([bad]))],
                                  schemas.ARCHIVE_PAGES)
    with pytest.raises(Exception, match="published_at"):
        pipeline.load_news(pages, names, load_time=when)
    assert sorted(map(tuple, spark.table(names.news).collect()), key=repr) == before
