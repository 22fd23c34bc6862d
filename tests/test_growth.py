"""Stored tables grow without rewriting what they hold.  All observations and articles are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from newsmetrics import schemas
from newsmetrics.config import TableNames
from newsmetrics.operators import metrics
from newsmetrics.plans import landing, pipeline, tables, watchlist
from newsmetrics.sources.archive import article_occurrences

PERIODS = "period_year int, period_month int"
JAN, FEB = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)


@pytest.fixture
def namespace(spark):
    name = f"grow_{uuid.uuid4().hex[:8]}"
    pipeline.prepare_namespaces(spark, TableNames(metrics=f"{name}.t", news=f"{name}.t", result=f"{name}.t"))
    yield name
    tables.drop_namespace(spark, name)


def observations(spark, rows):
    """Rows of (country, code, day of March 2020, confirmed, loaded at)."""
    return spark.createDataFrame(
        [(f"{code}_{i}", dt.date(2020, 3, day), code, name, 1, n, None, None, None, None, None, at)
         for i, (name, code, day, n, at) in enumerate(rows)], schemas.OBSERVATIONS)


def pages(spark, articles):
    body = json.dumps({"response": {"docs": articles}})
    return spark.createDataFrame([(1, 2020, 3, 1, JAN, 200, body)], schemas.ARCHIVE_PAGES)


def files(spark, name):
    """Content digests of the files that hold a table."""
    return {p: hashlib.sha256(Path(p.removeprefix("file://")).read_bytes()).hexdigest() for p in spark.table(name).inputFiles()}


def body(n):
    return json.dumps({"response": {"docs": [{"_id": str(i)} for i in range(n)]}})


def test_requests_are_logged_once_and_failures_are_due_again(spark, namespace):
    log, asked = f"{namespace}.log", []
    wanted = spark.createDataFrame([(2020, 1), (2020, 1), (2020, 2), (2020, 3), (2020, 11)], PERIODS)

    def request(*contents):
        answer = landing.file_service(spark.createDataFrame(list(contents), "path string, content string"))

        def service(periods):
            asked.append({r.period_month for r in periods.collect()})
            return answer(periods)

        landing.request_months(wanted, log, service)
        return sorted(((r.period_month, r.path, r.good, r.articles) for r in spark.table(log).collect()), key=str)

    held = [("a/2020/1.json", body(2)), ("b/2020/1.json", body(0)), ("a/2020/2.json", "<html>"), ("a/2020/1.json.part", body(9)),
            ("a/2020/01.json", body(9)), ("a/12020/1.json", body(9)), ("2020/3.json", body(9)), ("a/2020/11.json", None)]
    first = [(1, "a/2020/1.json", True, 2), (1, "b/2020/1.json", True, 0), (11, "a/2020/11.json", False, 0),
             (2, "a/2020/2.json", False, 0), (3, None, False, 0)]
    assert request(*held) == first
    before = files(spark, log)
    assert request(*held) == first and files(spark, log) == before
    assert request(*held, ("c/2020/3.json", body(1)), ("c/2020/2.json", body(1)))[-3:] == [
        (2, "c/2020/2.json", True, 1), (3, "c/2020/3.json", True, 1), (3, None, False, 0)]
    request(*held)
    assert asked == [{1, 2, 3, 11}, {2, 3, 11}, {2, 3, 11}, {2, 11}]
    usable = landing.logged_pages(spark.table(log))
    assert article_occurrences(usable).count() == 4


def test_requests_on_executors_survive_failures(spark, namespace):
    def fetch(year, month, page):
        if month == 2:
            raise OSError("made-up failure")
        return 200, body(month)

    landing.request_months(spark.createDataFrame([(2020, 1), (2020, 2)], PERIODS), f"{namespace}.log",
                           landing.http_service(fetch, retries=0))
    assert sorted((r.period_month, r.path, r.articles) for r in spark.table(f"{namespace}.log").collect()) == [
        (1, "archive/2020/1.json", 1), (2, None, 0)]


def test_removed_responses_leave_the_landed_archive(spark, namespace):
    both = pages(spark, [{"_id": "a"}]).unionByName(pages(spark, [{"_id": "b"}]).withColumn("fetch_id", F.lit(2).cast("long")))
    landing.land_articles(both, f"{namespace}.articles")
    left = landing.landed_articles(both.where("fetch_id = 2"), f"{namespace}.articles")
    assert [r.article_id for r in left.collect()] == ["b"]


def test_added_countries_leave_others_untouched(spark, namespace, monkeypatch):
    names = watchlist.WatchlistTables(*(f"{namespace}.{t}" for t in ("metrics", "news", "result", "quarantine", "ledger")))
    obs = observations(spark, [("Spain", "ES", 1, 5, JAN), ("France", "FR", 1, 6, JAN), ("France", None, 1, 100, JAN), ("France", "FR", 2, 1, JAN)])
    news = pages(spark, [{"abstract": "Travel from Spain to France", "pub_date": "2020-03-01T10:00:00Z"}])

    def add(*countries):
        return watchlist.add_countries(obs, news, countries, names, load_time=JAN)

    assert add("Spain") == ["Spain"]
    held = {t: files(spark, t) for t in (names.metrics, names.news, names.result)}
    with monkeypatch.context() as m:
        m.setattr(watchlist, "insert_batch", lambda *args: (_ for _ in ()).throw(RuntimeError("made-up failure")))
        with pytest.raises(RuntimeError):
            add("Spain", "France")
    assert add("Spain", "France", "Atlantis") == ["Atlantis", "France"]
    complete = {t: files(spark, t) for t in held}
    assert add("France", "Atlantis") == [] and {t: files(spark, t) for t in held} == complete
    assert all(held[t].items() < complete[t].items() for t in held)
    assert sorted((r.country_name, r.date.day, r.total_new_confirmed, r.news_1_abstract is not None) for r in spark.table(names.result).collect()) == [
        ("France", 1, 6, True), ("France", 2, 1, False), ("Spain", 1, 5, True)]
    assert spark.table(names.quarantine).count() == 1
