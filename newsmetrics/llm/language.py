"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent runs of one to three letters in
order.  A text gets the language whose profile its own list differs from
least, adding up how far out of place each of its n-grams stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 400
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_codes(text: str) -> np.ndarray:
    """All n-grams of a text's lower-cased letters, as numbers, in no special order.

    Whatever stands between letters is one word boundary (0), which n-grams
    may begin or end with.
    """
    marks = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    marks = np.where(_letters()[marks], marks, 0).astype(np.uint64)
    marks = marks[np.append(True, (marks[1:] != 0) | (marks[:-1] != 0))]
    one = marks[marks != 0]
    two = (marks[:-1] << np.uint64(21) | marks[1:]) if len(marks) > 1 else one[:0]
    three = ((marks[:-2] << np.uint64(42) | marks[1:-1] << np.uint64(21) | marks[2:])[marks[1:-1] != 0]) if len(marks) > 2 else one[:0]
    return np.concatenate([one, two, three]) if len(one) else one


def ranked(codes: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The most frequent codes, most frequent first; ties in order of the code."""
    grams, counts = np.unique(codes, return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:size]]


@dataclass
class Profiles:
    """Ranks of all languages' profile n-grams; ``size`` stands for absence."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def of(cls, rows: list[tuple[str, int, int]], size: int = PROFILE) -> Profiles:
        """From (language, code, rank) rows."""
        languages = sorted({r[0] for r in rows})
        grams = np.unique(np.array([r[1] for r in rows], np.uint64))
        ranks = np.full((len(grams), len(languages)), size)
        if rows:
            place = {name: k for k, name in enumerate(languages)}
            ranks[np.searchsorted(grams, np.array([r[1] for r in rows], np.uint64)), [place[r[0]] for r in rows]] = [r[2] for r in rows]
        return cls(languages, grams, ranks, size)

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 minus its share of the greatest possible distance."""
        own = ranked(ngram_codes(text or ""), self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], self.size)
        places = np.arange(len(own))[:, None]
        distance = np.where(ranks < self.size, np.abs(ranks - places), self.size).sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (self.size * len(own)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def add(lang: str, codes: list[np.ndarray]) -> None:
        grams, counts = np.unique(np.concatenate(codes), return_counts=True)
        if lang in totals:
            both = np.concatenate([totals[lang][0], grams])
            grams, place = np.unique(both, return_inverse=True)
            counts = np.bincount(place, np.concatenate([totals[lang][1], counts])).astype(np.int64)
        totals[lang] = (grams, counts)

    for batch in batches:
        held: dict[str, list[np.ndarray]] = {}
        sizes: dict[str, int] = {}
        for lang, text in zip(batch.column(0).to_pylist(), (t.as_py() for t in batch.column(1))):
            codes = ngram_codes(text)
            held.setdefault(lang, []).append(codes)
            sizes[lang] = sizes.get(lang, 0) + len(codes)
            if sizes[lang] > 2_000_000:
                add(lang, held.pop(lang))
                sizes[lang] = 0
        for lang, codes in held.items():
            add(lang, codes)
    for lang, (grams, counts) in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts.astype(np.int64))],
                                         names=["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE) -> Profiles:
    """Count n-grams over all whole texts with a known language and keep each language's profile.

    Only the finished profiles (``size`` rows per language) reach the driver.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("content")).where("lang IS NOT NULL AND content IS NOT NULL")
    counts = rows.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    top = counts.withColumn("place", place).where(F.col("place") < size)
    return Profiles.of([tuple(r) for r in top.select("lang", "gram", "place").collect()], size)


def _identify(shared):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.identify(t.as_py()) for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                             names=[*batch.schema.names[:-1], "lang_pred", "score"])
    return task


def identify_language(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: ``id_col``, ``lang_pred`` and ``score`` (0 to 1).

    A text without letters, a null text, or an empty set of profiles gives
    ``und`` with score 0.  Ties go to the first language by code point.  One
    row per input row; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("content"))
    kind = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(_identify(shared), kind).withColumnRenamed("id", id_col)
