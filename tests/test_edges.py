"""Edge cases of parsing and matching, storage failures, and brute-force checks of the rest."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from newsmetrics import schemas
from newsmetrics.config import TableNames
from newsmetrics.functions.timeparse import parse_offset_time
from newsmetrics.operators import articles, graph, metrics
from newsmetrics.plans import jobs, pipeline, tables
from newsmetrics.sources import archive, tables as src

T = dt.datetime


@pytest.mark.parametrize("text, want", [
    ("2020-03-01T12:00:00+02:00", T(2020, 3, 1, 10)),
    ("2020-03-01T11:00:00Z", T(2020, 3, 1, 11)),
    ("2020-03-01T23:30:00-0500", T(2020, 3, 2, 4, 30)),
    ("2020-03-01T08:00:00+0000", T(2020, 3, 1, 8)),
    ("2020-02-30T00:00:00+0000", None),
    ("2020-03-01T10:00:00", None),
    ("2020-03-01T10:00:00.5Z", None),
    ("2020-03-01 10:00:00Z", None),
    ("2020-03-01T24:00:00Z", None),
    ("2020-03-01T23:59:60Z", None),
    ("2020-03-01T10:00:00+0960", None),
    ("", None),
    (None, None),
])
def test_publication_time_forms(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string").select(parse_offset_time(F.col("s")).alias("t"))
    assert df.first()["t"] == want


def _pages(spark, bodies):
    rows = [(i, 2020, 3, 1, T(2020, 4, 1, i), 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.ARCHIVE_PAGES)


def test_unusable_bodies_give_no_articles(spark):
    good = json.dumps({"response": {"docs": [{"_id": "x", "a": "España"}, {"_id": 5}]}})
    bodies = [good, None, "", "<html>503</html>", '{"fault": "rate limit"}', good[:-5],
              '{"response": {"meta": {}}}', '{"response": {"docs": {"a": 1}}}', '{"response": {"docs": []}}']
    occ = archive.article_occurrences(_pages(spark, bodies)).collect()
    assert [(r["fetch_id"], r["doc_index"], r["article_id"]) for r in occ] == [(0, 0, "x"), (0, 1, None)]
    assert "España" in occ[0]["doc"]
    summary = {r["fetch_id"]: (r["good"], r["n_docs"])
               for r in archive.response_summary(_pages(spark, bodies)).collect()}
    assert summary[0] == (True, 2) and summary[8] == (True, 0)
    assert all(not summary[i][0] for i in range(1, 8))


def test_matching_rules(spark):
    # Invented articles, one per rule.
    docs = [
        {"_id": "1", "t": "Vitaly travels"},            # Italy inside a word
        {"_id": "2", "t": "Italian tourism"},           # no country
        {"_id": "3", "t": "roast TURKEY on Travel day"},  # case, false positive kept
        {"_id": "4", "travel_desk": None, "t": "Spain"},  # topic only in a key name
        {"_id": "5", "t": "Spain tourist trips"},       # no topic term
        {"_id": "6", "t": "España tourism"},        # native spelling is not the name
    ]
    pages = _pages(spark, [json.dumps({"response": {"docs": docs}})])
    keys = spark.createDataFrame([(c, 2020, 3) for c in ("Italy", "Turkey", "Spain")],
                                 "country_name string, year int, month int")
    tagged = articles.tag_articles(articles.filter_topics(archive.article_occurrences(pages)), keys)
    got = sorted((r["article_id"], r["country_name"]) for r in tagged.collect())
    assert got == [("1", "Italy"), ("3", "Turkey"), ("4", "Spain")]


def test_period_not_publication_month(spark):
    doc = {"_id": "g", "t": "Greece tourism", "pub_date": "2020-01-01T15:00:00+0000"}
    pages = _pages(spark, [json.dumps({"response": {"docs": [doc]}})])
    keys = spark.createDataFrame([("Greece", 2020, 1)], "country_name string, year int, month int")
    assert articles.build_news(archive.article_occurrences(pages), keys).count() == 0


def test_failed_replace_keeps_old_table(spark):
    name = "edge_ns.metrics"
    pipeline.prepare_namespaces(spark, TableNames(metrics=name))
    good = spark.createDataFrame([("Spain", "ES", dt.date(2020, 1, 1), 1, 1, 1)], schemas.DAILY_METRICS)
    assert tables.replace_table(good, name, schemas.DAILY_METRICS) == 1
    bad = spark.createDataFrame([("Spain", None, dt.date(2020, 1, 2), 1, 1, 1)],
                                "country_name string, country_code string, date date, "
                                "total_new_confirmed long, total_new_deceased long, "
                                "total_new_persons_vaccinated long")
    with pytest.raises(Exception):
        tables.replace_table(bad, name, schemas.DAILY_METRICS)
    assert [tuple(r) for r in spark.table(name).collect()] == [("Spain", "ES", dt.date(2020, 1, 1), 1, 1, 1)]
    staging = [t.name for t in spark.catalog.listTables("edge_ns") if "staging" in t.name]
    assert staging == []


def test_recreate_insert_and_drop(spark):
    name = "edge_ns2.news"
    pipeline.prepare_namespaces(spark, TableNames(news=name))
    with pytest.raises(ValueError):
        tables.insert_batch(spark.createDataFrame([], schemas.NEWS), name)
    tables.recreate_table(spark, name, schemas.NEWS)
    assert spark.table(name).count() == 0
    row = ("Spain", "a", "s", None, 3, T(2020, 1, 1), T(2024, 1, 1))
    tables.insert_batch(spark.createDataFrame([row], schemas.NEWS), name)
    tables.insert_batch(spark.createDataFrame([row], schemas.NEWS), name)
    assert spark.table(name).count() == 2
    tables.drop_table(spark, name)
    tables.drop_table(spark, name)
    tables.drop_namespace(spark, "edge_ns2")
    tables.drop_namespace(spark, "edge_ns2")
    assert not spark.catalog.databaseExists("edge_ns2")


def test_quarantine_split_is_lossless(spark, data_dir):
    from newsmetrics.operators.quality import split_quarantine
    obs = src.read_observations(spark, f"{data_dir}/sf0.01")
    bad, good = split_quarantine(obs)
    assert bad.drop("reason").unionByName(good).exceptAll(obs).count() == 0
    assert obs.exceptAll(bad.drop("reason").unionByName(good)).count() == 0
    assert good.where("country_name IS NULL OR country_code IS NULL").count() == 0


def test_duplicate_groups_match_union_find(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    occ = archive.article_occurrences(src.read_archive_pages(spark, base))
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in graph.duplicate_article_groups(occ).collect()}
    edges = graph.occurrence_keys(occ).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        a, b = find(("o", e["fetch_id"], e["doc_index"])), find(("k", e["key"]))
        parent[a] = b
    members: dict = {}
    for e in edges:
        members.setdefault(find(("o", e["fetch_id"], e["doc_index"])), set()).add((e["fetch_id"], e["doc_index"]))
    want = {}
    for group in members.values():
        least = min(group)
        for m in group:
            want[m] = (least[0], least[1], len(group))
    assert got == want


def test_chained_links_form_one_group(spark):
    # Invented copies: A and B share an id, B and C share a URL, so all three are one group.
    docs = [{"_id": "A", "web_url": "u1"}, {"_id": "A", "web_url": "u2"},
            {"_id": "Z", "web_url": "u2"}, {"_id": "Q"}]
    occ = archive.article_occurrences(_pages(spark, [json.dumps({"response": {"docs": docs}})]))
    got = sorted(tuple(r) for r in graph.duplicate_article_groups(occ).collect())
    assert got == [(0, 0, 0, 0, 3), (0, 1, 0, 0, 3), (0, 2, 0, 0, 3), (0, 3, 0, 3, 1)]


def test_news_by_period_equals_news_load(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    a = jobs.news_union_by_period(spark, base).drop("created_at")
    b = jobs._news(spark, base).drop("created_at")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_article_versions_match_python(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    occ = archive.article_occurrences(src.read_archive_pages(spark, base)).where("article_id IS NOT NULL")
    rows = occ.select("article_id", "fetch_id", "doc_index", "fetched_at", "doc").collect()
    by_id: dict = {}
    for r in rows:
        by_id.setdefault(r["article_id"], []).append(r)
    got = {r["article_id"]: tuple(r)[1:] for r in articles.article_versions(occ).collect()}
    for aid, rs in by_id.items():
        cur = max(rs, key=lambda r: (r["fetched_at"], r["fetch_id"], r["doc_index"]))
        versions = len({json.dumps(json.loads(r["doc"]), sort_keys=True) for r in rs})
        assert got[aid] == (cur["fetch_id"], cur["doc_index"], cur["fetched_at"], len(rs), versions)


def test_locations_json_round_trip(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    loc = src.read_locations(spark, base)
    rows = {r["location_key"]: r.asDict() for r in loc.collect()}
    for r in jobs.locations_as_json(spark, base).collect():
        assert json.loads(r["json"]) == rows[r["location_key"]]


def test_declared_form_text(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    res = jobs.result_in_memory(spark, base)
    text = jobs.result_declared_form(spark, base)
    a = {(r["country_name"], r["date"]): (r["news_1_word_count"], r["news_1_published_at"]) for r in res.collect()}
    for r in text.collect():
        wc, ts = a[(r["country_name"], r["date"])]
        assert r["news_1_word_count"] == (None if wc is None else str(wc))
        assert r["news_1_published_at"] == (None if ts is None else ts.strftime("%Y-%m-%d %H:%M:%S"))


def _desc(v):
    if v is None:
        return 0
    if isinstance(v, int):
        return -v
    return tuple(-ord(ch) for ch in v) + (1,)


def test_partitioned_table_survives_repeated_replacement(spark):
    name = "edge_ns3.parts"
    pipeline.prepare_namespaces(spark, TableNames(metrics=name))
    for round_no in range(3):
        rows = spark.range(30).select((F.col("id") + round_no).alias("v"), (F.col("id") % 4).alias("p"))
        assert tables.replace_table(rows, name, partition_by=("p",)) == 30
        got = sorted(r["v"] for r in spark.table(name).collect())
        assert got == list(range(round_no, round_no + 30))


def test_news_from_current_versions_only(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    occ = archive.article_occurrences(src.read_archive_pages(spark, base))
    rows = occ.select("article_id", "fetch_id", "doc_index", "fetched_at").collect()
    current = {}
    for r in rows:
        if r["article_id"] is None:
            continue
        best = current.get(r["article_id"])
        if best is None or (r["fetched_at"], r["fetch_id"], r["doc_index"]) > best:
            current[r["article_id"]] = (r["fetched_at"], r["fetch_id"], r["doc_index"])
    keep = {(v[1], v[2]) for v in current.values()} | {
        (r["fetch_id"], r["doc_index"]) for r in rows if r["article_id"] is None}
    kept = spark.createDataFrame(sorted(keep), "fetch_id long, doc_index int")
    chosen = occ.join(kept, ["fetch_id", "doc_index"], "left_semi")
    keys = metrics.country_months(jobs._metrics(spark, base))
    want = articles.build_news(chosen, keys, load_time=T(2024, 1, 1)).drop("created_at")
    got = jobs.news_load_dedup(spark, base, table="edge_dd.news").drop("created_at")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_recreate_and_load_equals_news_load(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = jobs.news_recreate_and_load(spark, base).drop("created_at")
    want = jobs._news(spark, base).drop("created_at")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_metrics_by_date_come_in_order(spark, data_dir):
    dates = [r["date"] for r in jobs.metrics_by_date(spark, f"{data_dir}/sf0.01").collect()]
    assert len(set(dates)) > 300 and dates == sorted(dates)
