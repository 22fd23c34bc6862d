"""Benchmark decontamination: find test passages in training documents and cut them out.

The word windows of a block of benchmark items, as a sorted array of hashes,
go to every task with a broadcast.  A block holds at most ``BLOCK_TEXT`` bytes
of text, so the broadcast stays small whatever the benchmark's size; a larger
benchmark is searched block after block in the same pass over the documents,
which are never shuffled.  A window whose hash occurs is compared word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmetrics.llm import words as W

WINDOW = 13
#: Bytes of benchmark text that one broadcast covers.
BLOCK_TEXT = 8 << 20

_FOUND = "n_words long, spans array<struct<first:long,last:long>>, items array<string>"


@dataclass
class Windows:
    """The word windows of some benchmark items, ordered by hash.

    ``sizes`` are the window lengths in use: items shorter than a window are
    one window of their own length.
    """

    hashes: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    texts: np.ndarray
    names: list[str | None]
    phrases: list[bytes]

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window: int) -> Windows:
        where: dict[bytes, int] = {}
        found: dict[int, list[np.ndarray]] = {}
        for block in W.blocks(pa.array([t for _, t in items], pa.string()), W.LETTERS):
            for d in range(block.documents):
                a, b = int(block.bounds[d]), int(block.bounds[d + 1])
                size = min(window, b - a)
                if not size:
                    continue
                words = [block.word(i) for i in range(a, b)]
                places = [where.setdefault(b" ".join(words[i:i + size]), len(where)) for i in range(len(words) - size + 1)]
                hashes = W.window_hashes(block.hashes[a:b], size)
                found.setdefault(size, []).append(np.array([hashes, np.full(len(hashes), block.first + d), places], np.uint64))
        parts = [(size, np.concatenate(rows, axis=1)) for size, rows in sorted(found.items())]
        hashes, owner, text = np.concatenate([p for _, p in parts], axis=1) if parts else np.zeros((3, 0), np.uint64)
        sizes = np.repeat([s for s, _ in parts], [p.shape[1] for _, p in parts]).astype(np.int64)
        order = np.argsort(hashes, kind="stable")
        return cls(hashes[order], sizes[order], owner[order].astype(np.int64), text[order].astype(np.int64),
                   [name for name, _ in items], list(where))


def _hits(block: W.Block, windows: Windows, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
    """(document, first word, word after the last, item) of every occurrence of a window."""
    for size, sieve in filters.items():
        found = W.window_hashes(block.hashes, size)
        document = np.searchsorted(block.bounds, np.arange(len(found)), side="right") - 1
        likely = np.flatnonzero(sieve[(found >> np.uint64(44)).astype(np.int64)])
        likely = likely[block.bounds[document[likely] + 1] - likely >= size]
        low = np.searchsorted(windows.hashes, found[likely])
        high = np.searchsorted(windows.hashes, found[likely], side="right")
        for at, a, b in zip(likely[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
            phrase = b" ".join(block.word(i) for i in range(at, at + size))
            for k in range(a, b):
                if windows.sizes[k] == size and windows.phrases[windows.texts[k]] == phrase:
                    yield int(document[at]), at, at + size, int(windows.items[k])


def _search(shared, column: str, carried: bool):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: Windows = shared.value
        filters = {}
        for size in np.unique(windows.sizes).tolist():
            filters[size] = np.zeros(1 << 20, bool)
            filters[size][(windows.hashes[windows.sizes == size] >> np.uint64(44)).astype(np.int64)] = True
        for batch in batches:
            counts, spans, items = [], [], []
            for block in W.blocks(batch.column(column), W.LETTERS):
                counts.extend(np.diff(block.bounds).tolist())
                covers = [set() for _ in range(block.documents)]
                owners = [set() for _ in range(block.documents)]
                for d, first, last, item in _hits(block, windows, filters):
                    covers[d].add((first - int(block.bounds[d]), last - int(block.bounds[d])))
                    owners[d].add(windows.names[item])
                spans.extend(covers)
                items.extend(owners)
            if carried:
                for now, old in ((spans, batch.column("spans").to_pylist()), (items, batch.column("items").to_pylist())):
                    for mine, before in zip(now, old):
                        mine.update(tuple(x.values()) if isinstance(x, dict) else x for x in before)
            struct = pa.struct([("first", pa.int64()), ("last", pa.int64())])
            merged = [[{"first": a, "last": b} for a, b in merge_spans(s)] for s in spans]
            new = {"n_words": pa.array(counts, pa.int64()), "spans": pa.array(merged, pa.list_(struct)),
                   "items": pa.array([sorted(i, key=lambda x: (x is not None, x)) for i in items], pa.list_(pa.string()))}
            kept = [c for c in batch.schema.names if c not in new]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new.values()], names=[*kept, *new])
    return task


def merge_spans(spans) -> list[tuple[int, int]]:
    """Sorted, disjoint spans covering the same words."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", block_text: int = BLOCK_TEXT) -> DataFrame:
    """Where word windows of benchmark items occur in documents.

    Words are runs of letters and digits (all non-ASCII characters count as
    letters), with A-Z in lower case.  A window is ``window`` consecutive words
    of an item; an item with fewer words is one window.  Returns one row per
    row of ``docs``: ``id_col`` and ``text_col``, ``n_words``, ``spans``
    (disjoint word ranges inside any occurrence, the end excluded) and
    ``items`` (identifiers, as text, of the items found).  Null and empty
    texts have no words on either side; repeated rows are searched alike; an
    empty benchmark finds nothing.  Other columns are not read.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("content")).where("content IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    parts = max(1, -(-size // block_text))
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("content"))
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("item", "content"), F.lit(parts)) == part).collect()
        shared = spark.sparkContext.broadcast(Windows.of([tuple(r) for r in mine], window))
        kind = f"id {found.schema['id'].dataType.simpleString()}, content string, {_FOUND}"
        found = found.mapInArrow(_search(shared, "content", part > 0), kind)
    return found.select(F.col("id").alias(id_col), F.col("content").alias(text_col), "n_words", "spans", "items")


def contamination_report(found: DataFrame, id_col: str = "doc_id", percent: int = 5) -> DataFrame:
    """Per document: words hit, items found and whether at least ``percent`` of its words are hit."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"])
    return found.select(
        id_col, "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given word ranges; what stands between kept words stays."""
    block = next(W.blocks(pa.array([text], pa.string()), W.LETTERS))
    raw, out, at = text.encode(), [], 0
    for first, last in spans:
        out.append(raw[at:block.starts[first]])
        at = int(block.ends[last - 1])
    return b"".join([*out, raw[at:]]).decode()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [cut_spans(t, [tuple(s.values()) for s in spans]) if spans else t
                 for t, spans in zip(batch.column("content").to_pylist(), batch.column("spans").to_pylist())]
        yield batch.set_column(batch.schema.get_field_index("content"), "content", pa.array(texts, pa.string()))


def remove_spans(found: DataFrame, text_col: str = "text") -> DataFrame:
    """``find_contamination``'s rows with the hit words cut out of their texts."""
    named = found.withColumnRenamed(text_col, "content")
    return named.mapInArrow(_cut, named.schema).withColumnRenamed("content", text_col)
