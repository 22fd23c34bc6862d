"""Parameters of the metrics, news and result builds, with their default values."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Countries watched by the default build, matched by exact English name.
DEFAULT_COUNTRIES = ("Spain", "Greece", "Turkey", "Italy", "Egypt", "Portugal")

# Terms an article must contain (case-insensitively) to count as travel news.
DEFAULT_TOPICS = ("tourism", "travel")


@dataclass(frozen=True)
class MetricsParams:
    """Which observations feed the daily metrics.

    ``countries`` are compared exactly (case, spacing and spelling matter);
    ``date_from`` and ``date_to`` bound the day, both inclusive.
    """

    countries: tuple[str, ...] = DEFAULT_COUNTRIES
    date_from: str = "2020-01-01"
    date_to: str = "2020-12-31"


@dataclass(frozen=True)
class NewsParams:
    """Which archive articles become news rows."""

    topics: tuple[str, ...] = DEFAULT_TOPICS


@dataclass(frozen=True)
class ResultParams:
    """How many of each day's latest articles the result carries."""

    slots: int = 3


@dataclass(frozen=True)
class TableNames:
    """Catalog names of the stored tables, as ``namespace.table``."""

    metrics: str = "raw.metrics_2020"
    news: str = "raw.news_2020"
    result: str = "result.result"


def months_in_range(date_from: str, date_to: str) -> list[tuple[int, int]]:
    """Calendar (year, month) pairs from ``date_from``'s month to ``date_to``'s, inclusive."""
    lo, hi = dt.date.fromisoformat(date_from), dt.date.fromisoformat(date_to)
    out, y, m = [], lo.year, lo.month
    while (y, m) <= (hi.year, hi.month):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def key_bound(params: MetricsParams) -> int:
    """Most (country, year, month) keys the metrics can have: watched countries x months."""
    return len(set(params.countries)) * len(months_in_range(params.date_from, params.date_to))
