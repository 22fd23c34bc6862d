"""Case-insensitive literal substring tests, kept as JVM expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def lowered(text: Column | str) -> Column:
    """Lower-case text the way every match in this package compares it."""
    return F.lower(F.col(text) if isinstance(text, str) else text)


def contains_term(text_lc: Column, term: str | Column) -> Column:
    """True when already lower-cased text contains ``term`` as a plain substring.

    ``Column.contains`` is a literal test, so terms need no escaping the way
    ``like`` or ``rlike`` patterns would.
    """
    needle = F.lower(term) if isinstance(term, Column) else F.lit(term.lower())
    return text_lc.contains(needle)


def contains_any(text_lc: Column, terms: Iterable[str]) -> Column:
    """True when lower-cased text contains at least one of ``terms``."""
    terms = list(terms)
    if not terms:
        return F.lit(False)
    test = contains_term(text_lc, terms[0])
    for t in terms[1:]:
        test = test | contains_term(text_lc, t)
    return test
