"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast by ``broadcast_if_bounded``.
DEFAULT_BROADCAST_ROWS = 100_000


LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def checked_sum(c: Column | str, what: str | None = None) -> Column:
    """SUM that is NULL for an all-NULL group and fails when the total leaves 64 bits.

    Values are added as 38-digit decimals, so the total is exact whatever
    the order of addition (and so whatever the partitioning); only the final
    total is checked against the 64-bit range.  This holds under any ANSI
    setting of the session.
    """
    c = F.col(c) if isinstance(c, str) else c
    return checked_long(F.sum(c.cast("decimal(38,0)")), what or "a measure")


def checked_window_sum(c: Column, window, what: str) -> Column:
    """Window SUM with the same exactness and 64-bit check as ``checked_sum``."""
    return checked_long(F.sum(c.cast("decimal(38,0)")).over(window), what)


def checked_long(total: Column, what: str) -> Column:
    """A decimal total as a 64-bit integer; fails when it does not fit."""
    outside = (total > F.lit(LONG_MAX)) | (total < F.lit(LONG_MIN))
    return F.when(outside, F.raise_error(F.lit(f"sum of {what} is outside the 64-bit range"))
                  ).otherwise(total.cast("long"))


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the
    frame is returned as is and the planner picks a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def latest_deliveries(observations: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest delivery of each (location_key, date): its row with the greatest loaded_at.

    Identical copies share ``loaded_at`` and count once.  Runs as one
    aggregation with a map-side partial step, so re-delivered copies are
    collapsed before the shuffle; a heavily restated key costs one struct
    per map task, never a whole group in memory.
    """
    keys = ["location_key", "date"]
    cols = columns or [c for c in observations.columns if c not in keys]
    rest = [c for c in cols if c not in keys and c != "loaded_at"]
    latest = F.max(F.struct("loaded_at", *rest)).alias("__latest")
    out = observations.groupBy(*keys).agg(latest)
    return out.select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in ["loaded_at", *rest]])
