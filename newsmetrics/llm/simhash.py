"""Near duplicates by SimHash: BK-trees over fingerprints that agree in half their bits.

1. Every document becomes a 64-bit fingerprint of its three-word shingles; equal
   fingerprints are folded into one.
2. A fingerprint has four parts of 16 bits.  Two fingerprints that differ in at
   most two bits agree in at least two parts, so each is dealt to six *shards*,
   one for every choice of two parts.  A shard with many members is dealt out
   again by the same rule over its free 32 bits; 16 free bits are left then, so
   no tree ever holds more than 65,536 fingerprints.
3. The fingerprints of a shard form a BK-tree: the children of a node are keyed
   by their Hamming distance to it.  Each fingerprint walks down its shard's
   tree and follows only edges whose key lies within the radius of its distance
   to the node.  A task builds and walks the trees of all its shards at once.
4. Components of the links are the groups.

Trees stay in the tasks that hold their shards: together they are as large as
the corpus, too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmetrics.llm.common import stored
from newsmetrics.operators.components import connected_components

#: Bits in which linked fingerprints may differ; the shards are laid out for two.
RADIUS = 2
SEED = 42
#: Members from which a shard is dealt out again.
LARGE_SHARD = 4_096
#: Pairs of fingerprint and tree node that a task looks at in one step.
STEP = 1_000_000
#: Bytes of a text that are split into words at once.
CHUNK = 1 << 20

_SPACES = b" \t\n\r\x0b\x0c"


def _chunks(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text, some thousands at a time."""
    start = 0
    while start < len(text):
        end = start + CHUNK
        while end < len(text) and text[end] not in _SPACES:
            end += 1
        yield text[start:end].lower().split()
        start = end


def fingerprint(text: bytes, size: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included; zero without words."""
    ones, total, held = np.zeros(64, np.int64), 0, []
    for words in _chunks(text):
        held += words
        if len(held) < size:
            continue
        runs = zip(*(held[k:] for k in range(size)))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
        for part in np.split(hashes, range(1 << 15, len(hashes), 1 << 15)):
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
        held = held[len(held) - size + 1:]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(held), SEED) if held else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", size)
                     for t in batch.column("content").cast(pa.large_binary())]
            prints = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), prints], names=["id", "print"])
    return task


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class Forest:
    """BK-trees over the members of several shards, one tree for each shard.

    ``children`` lists the members below a root, ordered by parent and by edge
    (their distance to the parent); ``edges`` holds both in one number.
    """

    def __init__(self, prints: np.ndarray, shards: np.ndarray) -> None:
        """``prints`` are distinct within a shard; equal ``shards`` numbers stand together."""
        self.prints = prints
        starts = np.flatnonzero(np.append(True, shards[1:] != shards[:-1])) if len(shards) else shards
        self.roots = np.repeat(starts, np.diff(np.append(starts, len(prints))))
        parents = self.roots.copy()
        left = np.flatnonzero(np.arange(len(prints)) != parents)
        children, edges = [], []
        while len(left):
            edge = parents[left] * 65 + _distance(prints[left], prints[parents[left]])
            # The first member that reaches an edge is the child there; later ones move on below it.
            found, first, which = np.unique(edge, return_index=True, return_inverse=True)
            children.append(left[first])
            edges.append(found)
            parents[left] = left[first][which]
            left = left[parents[left] != left]
        self.edges = np.concatenate([np.zeros(0, np.int64), *edges])
        order = np.argsort(self.edges)
        self.edges = self.edges[order]
        self.children = np.concatenate([np.zeros(0, np.int64), *children])[order]

    def within(self, members: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (member, other) of one shard whose fingerprints differ in 1 to ``radius`` bits."""
        todo = [(members, self.roots[members])]
        while todo:
            who, node = todo.pop()
            if len(who) > STEP:
                todo += [(who[:STEP // 2], node[:STEP // 2]), (who[STEP // 2:], node[STEP // 2:])]
                continue
            apart = _distance(self.prints[who], self.prints[node])
            near = (apart <= radius) & (who != node)
            yield who[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(apart + radius, 64), side="right")
            count = high - low
            if count.any():
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                todo.append((np.repeat(who, count), self.children[at]))


def _spanning(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a`` and ``b``, kept as the least member of each set in ``roots``."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def links_within(prints: np.ndarray, shards: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all similar members of each shard, at most one for each member."""
    forest, roots = Forest(prints, shards), np.arange(len(prints))
    for a, b in forest.within(np.arange(len(prints)), radius):
        _spanning(roots, a, b)
    linked = np.flatnonzero(roots != np.arange(len(prints)))
    return linked, roots[linked]


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the members of each shard; rows arrive ordered by shard."""
    held = np.zeros((0, 3), np.int64)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        shard = np.cumsum(np.append(False, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
        several = np.bincount(shard)[shard] > 1 if len(rows) else np.zeros(0, bool)
        prints = rows[several, 2]
        a, b = links_within(prints.view(np.uint64), shard[several])
        return pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], names=["a", "b"])

    for batch in batches:
        new = np.column_stack([batch.column(c).to_numpy() for c in ("parts", "value", "print")]).astype(np.int64)
        held = np.concatenate([held, new])
        # The last shard may go on in the next batch.
        last = int(np.flatnonzero((held[:, :2] != held[-1, :2]).any(axis=1)).max(initial=-1)) + 1 if len(held) else 0
        if last:
            yield links(held[:last])
            held = held[last:]
    yield links(held)


def _deal(bits: list[int], width: int) -> list[tuple[int, int]]:
    """(number, mask) of every choice of two parts among parts of ``width`` bits at ``bits``."""
    parts = [((1 << width) - 1) << b for b in bits]
    return [(k, a | b) for k, (a, b) in enumerate(combinations(parts, 2))]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


FIRST = _deal([0, 16, 32, 48], 16)


def _again(number: int, mask: int) -> list[tuple[int, int]]:
    """The finer shards of shard choice ``number``: two of four 8-bit parts of its free bits agree too."""
    free = [b for b in range(0, 64, 8) if not mask >> b & 1]
    return [(6 + 6 * number + k, mask | more) for k, more in _deal(free, 8)]


def _shards(choices: list[tuple[int, int]]) -> Column:
    return F.array(*[F.struct(F.lit(n).cast("long").alias("parts"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("value"))
                     for n, m in choices])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints in ``print`` that differ in two bits or fewer.

    ``prints`` holds each fingerprint once.
    """
    dealt = prints.select("print", F.explode(_shards(FIRST)).alias("s")).select("s.parts", "s.value", "print")
    large = dealt.groupBy("parts", "value").count().where(F.col("count") > LARGE_SHARD).select("parts", "value")
    large = stored(large, "simhash-large")
    if not large.isEmpty():
        finer = F.when(F.lit(False), _shards(FIRST))
        for number, mask in FIRST:
            finer = finer.when(F.col("parts") == number, _shards(_again(number, mask)))
        again = dealt.join(large, ["parts", "value"], "left_semi").select("print", F.explode(finer).alias("s"))
        dealt = dealt.join(large, ["parts", "value"], "left_anti").unionByName(again.select("s.parts", "s.value", "print"))
    placed = dealt.repartition("parts", "value").sortWithinPartitions("parts", "value", "print")
    return placed.mapInArrow(_walk, "a long, b long")


def similar_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most two of 64 bits.

    Words are separated by ASCII white space, with A-Z in lower case.  A bit is
    set if more than half the shingles' hashes have it.  A text with fewer words
    than a shingle has its whole word sequence as its one shingle; one without
    words, empty or null, has fingerprint zero and is linked like any other.
    Returns one row per input row: ``id_col``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id`` (least identifier of the group, chains of links
    included; null only if no row of the group has an identifier).  Rows that
    repeat an identifier each belong to their own fingerprint's group.  Other
    columns are not read.  An empty table gives none.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("content"))
    signed = stored(rows.mapInArrow(_fingerprints(shingle_words), "id long, print long"), "simhash-prints")
    heads = stored(signed.groupBy("print").agg(F.min("id").alias("head")), "simhash-heads")
    links = stored(fingerprint_links(heads.select("print")), "simhash-links")
    groups = heads.join(connected_components(links).withColumnRenamed("node", "print"), "print", "left").select(
        "print", "head", F.coalesce("root", "print").alias("root"))
    least = groups.groupBy("root").agg(F.min("head").alias("component_id"))
    named = groups.join(least, "root").select("print", "component_id")
    return signed.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
