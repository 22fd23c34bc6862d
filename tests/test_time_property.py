"""The publication-time parser agrees with Python's offset-aware parsing on generated text."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsmetrics.functions.timeparse import parse_offset_time

offsets = st.one_of(
    st.just("Z"),
    st.builds(lambda s, h, m: f"{s}{h:02d}{m:02d}", st.sampled_from("+-"), st.integers(0, 25), st.integers(0, 61)),
    st.builds(lambda s, h, m: f"{s}{h:02d}:{m:02d}", st.sampled_from("+-"), st.integers(0, 25), st.integers(0, 61)),
)
stamps = st.builds(
    lambda y, mo, d, h, mi, s, off: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{off}",
    st.integers(2, 9998), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
    st.integers(0, 61), st.integers(0, 61), offsets,
)


def python_utc(text: str):
    try:
        parsed = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S%z")
    except ValueError:
        return None
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


@settings(max_examples=5, deadline=None)
@given(st.lists(stamps, min_size=50, max_size=200))
def test_parser_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["t"] for r in df.select(parse_offset_time(F.col("s")).alias("t")).collect()]
    assert got == [python_utc(t) for t in texts]


LONGS = st.one_of(st.none(), st.integers(-(2 ** 63), 2 ** 63 - 1), st.integers(-1000, 1000))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), LONGS), min_size=1, max_size=40))
def test_checked_sum_matches_exact_sums(spark, rows):
    import pytest

    from newsmetrics.operators.common import checked_sum

    df = spark.createDataFrame(rows, "g int, v long")
    exact = {}
    for g, v in rows:
        exact.setdefault(g, [])
        if v is not None:
            exact[g].append(v)
    want = {g: (sum(vs) if vs else None) for g, vs in exact.items()}
    out = df.groupBy("g").agg(checked_sum("v", "v").alias("s"))
    if any(s is not None and not -(2 ** 63) <= s < 2 ** 63 for s in want.values()):
        with pytest.raises(Exception, match="64-bit"):
            out.collect()
    else:
        assert {r["g"]: r["s"] for r in out.collect()} == want


def test_checked_sum_is_exact_when_partial_sums_overflow(spark):
    from newsmetrics.operators.common import checked_sum

    big = 2 ** 62
    df = spark.createDataFrame([(0, big), (0, big), (0, -big), (1, None)], "g int, v long").repartition(3)
    got = {r["g"]: r["s"] for r in df.groupBy("g").agg(checked_sum("v").alias("s")).collect()}
    assert got == {0: big, 1: None}
