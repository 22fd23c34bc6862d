"""Physical plans: pushed filters, map-side top-k, hash joins, no Python in the main build."""

from __future__ import annotations

import contextlib
import io

from newsmetrics.plans import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_metrics_filters_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.daily_sums(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(date), In(country_name" in plan
    assert "GreaterThanOrEqual(date,2020-01-01)" in plan
    assert "partial_sum" in plan and "HashAggregate" in plan and "SortAggregate" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.daily_sums(spark, f"{data_dir}/sf0.001"))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "new_confirmed" in read_schema
    assert "new_recovered" not in read_schema and "location_key" not in read_schema


def test_top_articles_cut_before_shuffle(spark, data_dir):
    plan = _plan(jobs.top_articles(spark, f"{data_dir}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 2


def test_tagging_is_a_broadcast_hash_join_without_python(spark, data_dir):
    plan = _plan(jobs.tag_articles(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_result_build_has_no_python(spark, data_dir):
    plan = _plan(jobs.result_in_memory(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_landed_articles_are_pruned_by_period(spark, data_dir):
    plan = _plan(jobs.result_from_landed_archive(spark, f"{data_dir}/sf0.001"))
    assert "dynamicpruningexpression" in plan.lower()


def test_only_wanted_archive_periods_are_scanned(spark, data_dir):
    for job in (jobs.tag_articles, jobs.archive_status):
        scan = next(part for part in _plan(job(spark, f"{data_dir}/sf0.001")).split("\n\n") if "archive_pages" in part and "PushedFilters" in part)
        assert "EqualTo(period_year,2020)" in scan and "In(period_month" in scan
