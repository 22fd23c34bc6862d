"""The archive read from landed files and fetched on executors gives the same articles."""

from __future__ import annotations

import json
import os
import tempfile

from newsmetrics import schemas
from newsmetrics.sources import archive


def _body(label):
    # Invented archive envelope with one article.
    return json.dumps({"status": "OK", "response": {"docs": [{"_id": label, "abstract": "travel"}]}})


def test_landed_files(spark):
    base = tempfile.mkdtemp(prefix="run-landed-")
    for year, month, body in [(2020, 3, _body("m3")), (2020, 11, _body("m11")), (2020, 8, "<html>")]:
        os.makedirs(f"{base}/{year}", exist_ok=True)
        with open(f"{base}/{year}/{month}.json", "w", encoding="utf-8") as f:
            f.write(body)
    pages = archive.conform_pages(archive.read_landed_archive(spark, base))
    assert [(f.name, f.dataType) for f in pages.schema] == [(f.name, f.dataType) for f in schemas.ARCHIVE_PAGES]
    occ = archive.article_occurrences(pages).collect()
    assert sorted((r["period_year"], r["period_month"], r["article_id"]) for r in occ) == [
        (2020, 3, "m3"), (2020, 11, "m11")]


def test_fetch_on_executors_with_retries(spark):
    bodies = {(2020, 3): _body("a"), (2020, 4): _body("b")}

    def fetch(year, month, page):
        # Stand-in for an HTTP call; the URL and key below are made up for the test.
        # Month 5 never answers.
        if month == 5:
            raise TimeoutError("no answer from https://archive.example/?api-key=SECRET")
        return 200, bodies[(year, month)]

    periods = spark.createDataFrame([(2020, 3), (2020, 4), (2020, 5), (2020, 3)],
                                    "period_year int, period_month int")
    pages = archive.fetch_archive(periods, fetch, parallelism=2, retries=1, backoff_seconds=0.0)
    rows = {(r["period_year"], r["period_month"]): (r["status_code"], r["body"]) for r in pages.collect()}
    assert rows[(2020, 3)] == (200, bodies[(2020, 3)])
    assert rows[(2020, 5)] == (0, None)
    assert len(rows) == 3
    assert all("SECRET" not in (b or "") for _, b in rows.values())
    occ = archive.article_occurrences(archive.conform_pages(pages)).collect()
    assert sorted(r["article_id"] for r in occ) == ["a", "b"]


def test_period_paths(spark):
    periods = spark.createDataFrame([(2020, 3), (2021, 12)], "period_year int, period_month int")
    got = sorted(tuple(r) for r in archive.period_paths(periods).collect())
    assert got == [(2020, 3, "archive/2020/3.json"), (2021, 12, "archive/2021/12.json")]


def test_declared_schema_rejects_unreadable_columns(spark):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq
    import pytest

    from newsmetrics.sources import tables as src

    folder = tempfile.mkdtemp(prefix="run-types-")
    # Invented rows: new_confirmed stored as text, which cannot be read as bigint.
    table = pa.table({
        "location_key": ["ES"], "date": [dt.date(2020, 3, 1)], "country_code": ["ES"],
        "country_name": ["Spain"], "aggregation_level": pa.array([0], pa.int32()),
        "new_confirmed": ["12"], "new_deceased": [1], "new_recovered": [1], "new_tested": [1],
        "new_persons_vaccinated": [1], "new_persons_fully_vaccinated": [1],
        "loaded_at": [dt.datetime(2020, 3, 2)],
    })
    pq.write_table(table, f"{folder}/observations.parquet")
    with pytest.raises(Exception):
        src.scan_observations(src.read_observations(spark, folder)).collect()

    # Narrower integers widen to the declared bigint.
    widened = table.set_column(5, "new_confirmed", pa.array([12], pa.int32()))
    folder2 = tempfile.mkdtemp(prefix="run-types-")
    pq.write_table(widened, f"{folder2}/observations.parquet")
    row = src.scan_observations(src.read_observations(spark, folder2)).first()
    assert row["new_confirmed"] == 12
