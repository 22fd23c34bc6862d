"""Licence scans: texts stream through a suffix automaton of licence templates.

The automaton accepts every run of words of every template.  Following it word
by word gives, at each place of a text, the longest run ending there that some
template contains (its matching statistics).  Long runs of one template are
chained into spans, and the share of the template they cover is its score.
A span names its licence if it holds the whole template or enough of its words
that no ordinary legal phrase does; where spans of several licences overlap,
the one that explains most words stands.  Runs that hold a whole phrase, such
as "all rights reserved", are reported wherever they stand.
"""

from __future__ import annotations

import posixpath
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmetrics.llm import words as W
from newsmetrics.llm.license_texts import TEMPLATES

#: Phrases reported wherever their words stand together, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Words in a run that count as template text rather than chance.
LONG_RUN = 5
#: Words between two runs of one template that still belong to one span.
GAP = 8
#: Words of a template that name its licence, unless the template is shorter.
LEAST_MATCH = 20
#: Bytes of licence texts that every task may hold.
MAX_TEMPLATE_BYTES = 8 << 20


class SuffixAutomaton:
    """All runs of words of several word sequences, in linear size.

    Each state stands for runs that end at the same places of the templates;
    ``owners[s]`` are the templates holding them, ``whole[s]`` those ending with
    one of them as their entire text, with its length.
    """

    def __init__(self, sequences: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.owners: list[set[int]] = [set()]
        self.whole: list[list[tuple[int, int]]] = [[]]
        for k, words in enumerate(sequences):
            state = 0
            for word in words:
                state = self._extend(state, word)
            state = 0
            for word in words:
                state = self.next[state][word]
                above = state
                while above > 0 and k not in self.owners[above]:
                    self.owners[above].add(k)
                    above = self.link[above]
            self.whole[state].append((len(words), k))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.whole[state] = self.whole[state] + self.whole[self.link[state]]

    def _new(self, length: int, moves: dict[int, int], link: int, owners: set[int]) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.owners.append(owners)
        self.whole.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the runs that ``state`` + ``word`` stands for a state of their own."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target], set(self.owners[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        state, at = self._new(self.length[last] + 1, {}, 0, set()), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            self.link[state] = self._split(at, word, self.next[at][word])
        return state

    def stream(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """Per word: the state and the length of the longest known run that ends with it."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class Scanner:
    """Finds phrases and template text in the hashed words of documents."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, tuple[str, ...]]) -> None:
        texts = [*phrases, *(text for known in templates.values() for text in known)]
        self.labels = [*phrases.values(), *(label for label, known in templates.items() for _ in known)]
        self.phrases = len(phrases)
        self.words = [b.hashes[b.bounds[d]:b.bounds[d + 1]].tolist() for b in W.blocks(pa.array(texts), W.LETTERS) for d in range(b.documents)]
        self.sizes = [len(w) for w in self.words]
        self.automaton = SuffixAutomaton(self.words)
        pairs = [W.window_hashes(np.array(w, np.uint64), 2) for w in self.words]
        self.pairs = np.unique(np.concatenate(pairs))
        self.sieve = np.zeros(1 << 20, bool)
        self.sieve[(self.pairs >> np.uint64(44)).astype(np.int64)] = True
        self.openings = np.unique(np.array([p[0] for p, w in zip(pairs, self.words) if 1 < len(w) < LONG_RUN], np.uint64))

    def runs(self, block: W.Block) -> Iterator[tuple[int, int, int]]:
        """(document, first word, word after the last) of stretches made of template word pairs.

        Anything longer than one word that the automaton can follow lies within one.
        Stretches too short for a long run are left out unless a short text may begin there.
        """
        pairs = W.window_hashes(block.hashes, 2)
        at = np.flatnonzero(self.sieve[(pairs >> np.uint64(44)).astype(np.int64)])
        at = at[np.isin(pairs[at], self.pairs)]
        at = at[~np.isin(at + 1, block.bounds)]
        if not len(at):
            return
        breaks = np.flatnonzero(np.diff(at) > 1) + 1
        firsts, lasts = at[np.append(0, breaks)], at[np.append(breaks - 1, len(at) - 1)] + 2
        opens = np.logical_or.reduceat(np.isin(pairs[at], self.openings), np.append(0, breaks))
        worth = opens | (lasts - firsts >= LONG_RUN)
        firsts, lasts = firsts[worth], lasts[worth]
        documents = np.searchsorted(block.bounds, firsts, side="right") - 1
        yield from zip(documents.tolist(), firsts.tolist(), lasts.tolist())

    def scan(self, block: W.Block) -> list[dict]:
        """Per document: places of phrases and, per template, its chained spans and coverage."""
        places: list[list[tuple[int, int]]] = [[] for _ in range(block.documents)]
        matches: list[dict[int, list[tuple[int, int]]]] = [{} for _ in range(block.documents)]
        for d, first, last in self.runs(block):
            start = first - int(block.bounds[d])
            followed = list(self.automaton.stream(block.hashes[first:last].tolist()))
            for i, (state, length) in enumerate(followed):
                for size, k in self.automaton.whole[state]:
                    if k < self.phrases and size <= length:
                        places[d].append((start + i + 1 - size, k))
                    elif size < LEAST_MATCH and size <= length:
                        matches[d].setdefault(k, []).append((start + i + 1 - size, start + i + 1))
                ends = i + 1 == len(followed) or followed[i + 1][1] <= length
                if ends and length >= LONG_RUN:
                    for k in self.automaton.owners[state]:
                        if k >= self.phrases:
                            matches[d].setdefault(k, []).append((start + i + 1 - length, start + i + 1))
        return [{"places": sorted(set(p)), "spans": self.named(found)} for p, found in zip(places, matches)]

    def named(self, matches: dict[int, list[tuple[int, int]]]) -> list[tuple[int, int, int, int]]:
        """(template, first, last, words matched) of the spans that name a licence, by place.

        Of overlapping spans the one with most matched words stays, of equal ones
        the one that covers more of its template, then the first label.
        """
        spans = [(k, a, b, n) for k, runs in matches.items() for a, b, n in chain_runs(runs) if n >= min(LEAST_MATCH, self.sizes[k])]
        kept: list[tuple[int, int, int, int]] = []
        taken: list[tuple[int, int]] = []
        for k, a, b, n in sorted(spans, key=lambda s: (-s[3], -s[3] / self.sizes[s[0]], self.labels[s[0]], s)):
            at = bisect_left(taken, (b,)) - 1
            if at >= 0 and taken[at][1] > a:
                continue
            insort(taken, (a, b))
            kept.append((k, a, b, n))
        return sorted(kept, key=lambda s: (s[1], s))


def chain_runs(runs: list[tuple[int, int]], gap: int = GAP) -> list[tuple[int, int, int]]:
    """Join runs at most ``gap`` words apart: (first, last, words matched), the end excluded."""
    out: list[tuple[int, int, int]] = []
    for a, b in sorted(runs):
        if out and a - out[-1][1] <= gap:
            first, last, matched = out[-1]
            out[-1] = (first, max(last, b), matched + max(0, b - max(a, last)))
        else:
            out.append((a, b, b - a))
    return out


@lru_cache(maxsize=4)
def _scanner(phrases: tuple, templates: tuple) -> Scanner:
    return Scanner(dict(phrases), dict(templates))


_SPAN = pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("matched", pa.int64()), ("coverage", pa.float64())])
_FOUND = pa.schema([("n_words", pa.int64()), ("phrases", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))), ("spans", pa.list_(_SPAN))])


def _scan(phrases: tuple, templates: tuple):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(phrases, templates)
        for batch in batches:
            counts, places, spans = [], [], []
            for block in W.blocks(batch.column(1), W.LETTERS):
                counts.extend(np.diff(block.bounds).tolist())
                for found in scanner.scan(block):
                    places.append([{"label": scanner.labels[k], "first": a} for a, k in found["places"]])
                    spans.append([{"label": scanner.labels[k], "first": a, "last": b, "matched": n, "coverage": min(1.0, n / scanner.sizes[k])}
                                  for k, a, b, n in found["spans"]])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, f.type) for x, f in zip((counts, places, spans), _FOUND))],
                                             names=["id", *_FOUND.names])
    return task


def read_templates(spark: SparkSession, folder: str) -> dict[str, tuple[str, ...]]:
    """Whole licence texts from a folder of text files, labelled by file name without its ending.

    They can be added to ``TEMPLATES`` to find passages of long licences too.
    More than ``MAX_TEMPLATE_BYTES`` in all is an error, as every task holds them.
    """
    files = spark.read.text(folder, wholetext=True).select("_metadata.file_name", "_metadata.file_size", "value")
    size = files.agg(F.sum("file_size")).first()[0] or 0
    if size > MAX_TEMPLATE_BYTES:
        raise ValueError(f"{folder} holds {size} bytes; licence texts may have {MAX_TEMPLATE_BYTES} in all")
    return {posixpath.splitext(r.file_name)[0]: (r.value,) for r in files.orderBy("file_name").collect()}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] | None = None, templates: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Licence phrases and template passages of every document.

    Words are runs of letters and digits, with A-Z in lower case.  Returns one
    row per input row: ``id_col``, ``n_words``, ``phrases`` (label and first
    word of each place) and ``spans`` (label, word range, words matched and
    the covered share of the template).  Phrases and templates of a single word
    are not found.  Null and empty texts hold nothing.
    Other columns are not read.  An empty table gives none.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("content"))
    chosen = (tuple((PHRASES if phrases is None else phrases).items()), tuple((TEMPLATES if templates is None else templates).items()))
    kind = (f"id {rows.schema['id'].dataType.simpleString()}, n_words long, phrases array<struct<label:string,first:long>>, "
            "spans array<struct<label:string,first:long,last:long,matched:long,coverage:double>>")
    return rows.mapInArrow(_scan(*chosen), kind).withColumnRenamed("id", id_col)


def license_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One line per document: phrase counts and places, labels, and a score from 0 to 1.

    The score is 1 where a phrase stands, else the best covered share of a template.
    """
    starts = F.transform("phrases", lambda p: p["first"])
    base = F.transform("phrases", lambda p: p["label"])
    more = F.transform("spans", lambda s: s["label"])
    join = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    covered = F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0))
    return found.select(
        id_col, "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        join(base).alias("base_labels"), join(F.concat(base, more)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(covered).alias("score"))
