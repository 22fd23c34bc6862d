"""Stored tables survive failures, lie in the warehouse, and the archive is fetched and landed once."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F

from newsmetrics import schemas
from newsmetrics.plans import landing, pipeline, tables
from newsmetrics.config import TableNames
from newsmetrics.sources import tables as src


@pytest.fixture
def namespace(spark):
    name = f"store_{uuid.uuid4().hex[:8]}"
    pipeline.prepare_namespaces(spark, TableNames(metrics=f"{name}.t", news=f"{name}.t", result=f"{name}.t"))
    yield name
    tables.drop_namespace(spark, name)


def _names(spark, namespace):
    return sorted(t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary)


class Killed(BaseException):
    """Ends a replacement like the death of its process: nothing handles it."""


@pytest.mark.parametrize("parts", [(), ("part",)])
@pytest.mark.parametrize("step", ["written", "shown", "dropped"])
def test_a_killed_replacement_leaves_all_old_or_all_new_rows(spark, namespace, monkeypatch, parts, step):
    name = f"{namespace}.kept"
    old = spark.range(5).withColumn("part", F.col("id") % 2)
    tables.replace_table(old, name, partition_by=parts)

    def die(*args):
        raise Killed

    show = tables._show
    monkeypatch.setattr(tables, "_show" if step != "dropped" else "drop_table",
                        die if step != "shown" else lambda *args: (show(*args), die()))
    with pytest.raises(Killed):
        tables.replace_table(old.where("id < 2"), name, partition_by=parts)
    monkeypatch.undo()
    assert spark.table(name).count() == (5 if step == "written" else 2)
    assert tables.replace_table(old.where("id < 3"), name, partition_by=parts) == 3


def test_failures_leave_nothing_behind(spark, namespace, monkeypatch):
    name = f"{namespace}.kept"
    tables.replace_table(spark.range(5), name)
    names = _names(spark, namespace)

    def broken(*args):
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as m:
        m.setattr(tables, "_show", broken)
        with pytest.raises(RuntimeError):
            tables.replace_table(spark.range(2), name)
    with pytest.raises(Exception, match="made-up failure"):
        tables.replace_table(spark.range(2).select(F.raise_error(F.lit("made-up failure")).alias("id")), name)
    assert _names(spark, namespace) == names and len(names) == 2
    assert spark.table(name).count() == 5
    tables.drop_table(spark, name)
    assert _names(spark, namespace) == []


def test_columns_may_change_and_foreign_tables_stay(spark, namespace, monkeypatch):
    name = f"{namespace}.kept"
    tables.replace_table(spark.range(5), name)
    monkeypatch.setattr(tables, "_WRITTEN", set())
    tables.replace_table(spark.range(2).select(F.col("id").cast("string").alias("other")), name)
    assert spark.table(name).columns == ["other"]
    assert len(_names(spark, namespace)) == 3
    spark.range(3).write.saveAsTable(f"{namespace}.foreign")
    with pytest.raises(ValueError, match="foreign"):
        tables.replace_table(spark.range(1), f"{namespace}.foreign")
    assert spark.table(f"{namespace}.foreign").count() == 3


def test_tables_lie_in_the_warehouse(spark, namespace):
    tables.replace_table(spark.range(1), f"{namespace}.placed")
    place = spark.table(f"{namespace}.placed").inputFiles()[0].removeprefix("file:").lstrip("/")
    assert place.startswith(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:").lstrip("/"))


def test_missing_declared_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([], schemas.LOCATIONS).drop("population").write.parquet(f"{tmp_path}/locations.parquet")
    with pytest.raises(ValueError, match="population"):
        src.read_locations(spark, str(tmp_path))


def test_articles_are_landed_once(spark, namespace):
    # Made-up responses, one of them without articles.
    rows = [(i, 2020, i, 1, None, 200, json.dumps({"response": {"docs": [{"_id": f"{i}-{k}"} for k in range(i)]}})) for i in range(3)]
    pages = spark.createDataFrame(rows, schemas.ARCHIVE_PAGES)
    for _ in range(2):
        landing.land_articles(pages, f"{namespace}.articles")
        assert spark.table(f"{namespace}.articles").count() == 3
