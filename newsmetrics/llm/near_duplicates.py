"""Near duplicates: banded MinHash candidates, sequential Bayesian pruning, exact confirmation.

1. Each document becomes a set of word shingles and a MinHash signature.
   Documents with equal sets are folded into one representative.
2. Representatives that share a signature band meet in a bucket.  A pass over
   each bucket compares every member with a few leaders only and links what
   may belong together; the components of those links are *families*.  The
   linking radius is wide enough (by the triangle inequality of the Jaccard
   distance) that two similar members of a bucket never end up in two families.
3. Within a family, pairs are compared by signature in batches.  After each
   batch a pair is dropped if the posterior probability that it reaches the
   threshold falls below ``miss``.  Survivors, likeliest first, are confirmed
   on their full shingle sets unless confirmed links already join them.
4. Components of the confirmed links are the groups.

No step lists all pairs of a group: buckets and families give at most a few
links per member.  Large buckets and families are dealt out in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmetrics.llm import words as W
from newsmetrics.llm.common import stored
from newsmetrics.operators.components import connected_components

BANDS, ROWS = 21, 6
HASHES = BANDS * ROWS
#: Signature positions compared before each pruning decision.
BATCHES = (42, 84, 126)
#: Probability with which a pair at the threshold may be pruned unseen.
MISS = 0.001
#: Members of a bucket that one task compares with their leaders.
BUCKET_BLOCK = 20_000
#: Shingles of a family that one block holds (8 bytes each).
FAMILY_BLOCK = 1_000_000
#: Two standard deviations of a similarity estimated from a whole signature.
MARGIN = 0.07

_rng = np.random.default_rng(20)
_FLIPS = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_FACTORS = _rng.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

_SIGNATURE = "id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; fewer words count as one run."""
    return np.unique(W.window_hashes(words, min(size, len(words)) or size))


def min_hashes(found: np.ndarray) -> np.ndarray:
    """Least value of each of the hash functions over a non-empty set."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(least, ((low[i:i + 1024, None] ^ _FLIPS) * _FACTORS).min(axis=0), out=least)
    return least


def _sets(batch: pa.RecordBatch, column: str, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for block in W.blocks(batch.column(column), W.NON_SPACE):
        for d in range(block.documents):
            yield block.first + d, shingles(block.hashes[block.bounds[d]:block.bounds[d + 1]], size)


def _signatures(size: int):
    salts = W.mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums, least = [], [], np.zeros((batch.num_rows, HASHES), np.uint32)
            for row, found in _sets(batch, "content", size):
                counts.append(len(found))
                sums.append((found.sum(), W.mix(found).sum()))
                if len(found):
                    least[row] = min_hashes(found)
            keys = np.zeros((batch.num_rows, BANDS), np.uint64)
            for r in range(ROWS):
                keys = W.mix(keys + least[:, r::ROWS] + salts)
            some = np.array(counts, np.int64) > 0
            bands = pa.ListArray.from_arrays(
                np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS, keys.view(np.int64).ravel())
            short = ((least * np.uint32(2654435769)) >> np.uint32(24)).astype(np.uint8)
            a, b = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(a), pa.array(b), bands,
                 pa.array([s.tobytes() if k else None for s, k in zip(short, some)], pa.binary())],
                names=["id", "n_shingles", "set_a", "set_b", "bands", "signature"])
    return task


def _leaders(threshold: float):
    """Link the members of each bucket block to the leaders they may share a family with."""
    joins = threshold - MARGIN
    touches = joins + threshold - 1 - MARGIN

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, signs = None, [], np.zeros((16, HASHES), np.uint8)
        group = np.zeros(0, np.int64)
        for batch in batches:
            out = []
            members = zip(*(batch.column(c).to_pylist() for c in ("bucket", "block", "blocks", "id", "signature")))
            for bucket, block, blocks, row, signature in members:
                if (bucket, block) != current:
                    current, ids, group = (bucket, block), [], np.zeros(0, np.int64)
                sign = np.frombuffer(signature, np.uint8)
                if ids:
                    alike = (signs[:len(ids)] == sign).mean(axis=1)
                    near = np.flatnonzero(alike >= touches)
                    # One link for each group of leaders that is not linked yet.
                    groups, first = np.unique(group[near], return_index=True)
                    out.extend((None, row, ids[k]) for k in near[first])
                    if len(groups) > 1:
                        group[np.isin(group, groups)] = groups[0]
                    if alike.max() >= joins:
                        continue
                    group = np.append(group, groups[0] if len(groups) else len(ids))
                else:
                    group = np.zeros(1, np.int64)
                if len(ids) == len(signs):
                    signs = np.concatenate([signs, np.zeros_like(signs)])
                signs[len(ids)] = sign
                ids.append(row)
                if blocks > 1:
                    out.append((bucket, row, row))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in out], pa.int64()) for i in range(3)], names=["bucket", "a", "b"])
    return task


@lru_cache
def fewest_matches(compared: int, threshold: float, miss: float) -> int:
    """Least number of equal positions that leaves similarity >= threshold likelier than ``miss``.

    With a uniform prior the posterior of the similarity after k matches in n
    positions is Beta(k + 1, n - k + 1); its upper tail is a binomial sum.
    """
    n, total = compared + 1, 0.0
    for k in range(n):
        total += math.comb(n, k) * threshold ** k * (1 - threshold) ** (n - k)
        if total >= miss:
            return k
    return compared


def confirmed_links(sets: list[np.ndarray], signs: np.ndarray, blocks: np.ndarray, percent: int,
                    miss: float = MISS) -> list[tuple[int, int]]:
    """Links that join every pair of similar sets, directly or through others.

    Sets of two different blocks are compared only across the blocks.
    """
    sizes, root = np.array([len(s) for s in sets]), np.arange(len(sets))
    order = np.argsort(sizes, kind="stable")
    across, links = len(np.unique(blocks)) > 1, []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    step = max(1, 4_000_000 // (len(sets) * BATCHES[0]))
    for low in range(0, len(sets), step):
        rows = order[low:low + step]
        last = np.searchsorted(sizes[order], sizes[rows[-1]] * 100 // percent, side="right")
        others = order[low:last]
        i, j = np.nonzero(np.arange(len(others)) > np.arange(len(rows))[:, None])
        i, j = rows[i], others[j]
        may = sizes[i] * 100 >= sizes[j] * percent
        if across:
            may &= blocks[i] != blocks[j]
        i, j = i[may], j[may]
        matches, done = np.zeros(len(i), np.int64), 0
        for upto in BATCHES:
            matches = matches + (signs[i, done:upto] == signs[j, done:upto]).sum(axis=1)
            live = matches >= fewest_matches(upto, percent / 100, miss)
            i, j, matches, done = i[live], j[live], matches[live], upto
        likely = np.argsort(-matches, kind="stable")
        i, j, size = i[likely], j[likely], 64
        while len(i):
            for x, y in zip(i[:size].tolist(), j[:size].tolist()):
                if find(x) == find(y):
                    continue
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * both >= percent * (sizes[x] + sizes[y] - both):
                    root[find(x)] = find(y)
                    links.append((x, y))
            i, j, size = i[size:], j[size:], 2 * size
            tops = np.array([find(x) for x in range(len(root))])
            apart = tops[i] != tops[j]
            i, j = i[apart], j[apart]
    return links


def _verify(percent: int):
    def links(ids: list, sets: list, signs: list, blocks: list) -> pa.RecordBatch:
        found = confirmed_links(sets, np.array(signs), np.array(blocks), percent) if len(ids) > 1 else []
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[x[k]] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, ([], [], [], [])
        for batch in batches:
            for *key, block, row, found, sign in zip(*(batch.column(c).to_pylist() for c in ("family", "low", "high", "block", "id", "members", "signature"))):
                if key != current:
                    if current:
                        yield links(*held)
                    current, held = key, ([], [], [], [])
                for part, value in zip(held, (row, np.frombuffer(found, np.uint64), np.frombuffer(sign, np.uint8), block)):
                    part.append(value)
        if current:
            yield links(*held)
    return task


def _members(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([s.tobytes() for _, s in _sets(batch, "content", size)], pa.binary())
            keep = [c for c in batch.schema.names if c != "content"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), found], names=[*keep, "members"])
    return task


def _buckets(heads: DataFrame) -> DataFrame:
    """(bucket, id) of buckets with several members, one bucket for each set of members."""
    rows = heads.select("id", F.explode("bands").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
    chosen = sizes.where("n > 1").groupBy("n", "who").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.col("n") / BUCKET_BLOCK).alias("blocks")
    return rows.join(chosen.select("bucket", blocks), "bucket")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent``/100.

    Words are separated by ASCII white space, with A-Z in lower case.
    Returns one row per input row: ``id_col``, ``n_shingles``, ``component_id``
    (least identifier of the group, chains of links included) and ``kept``
    (the row carries that identifier).  A document with fewer words than a
    shingle has its whole word sequence as its one shingle.  One without words
    or text, and a row without an identifier, is linked with nothing and kept.
    Rows that repeat an identifier are one document of several sets and share
    their group.  Other columns are not read.  An empty table gives none.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("content"))
    signed = stored(rows.mapInArrow(_signatures(shingle_words), _SIGNATURE), "near-signatures")
    usable = signed.where("n_shingles > 0 AND id IS NOT NULL")
    same = usable.groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("head"))
    equal = usable.join(same, ["set_a", "set_b", "n_shingles"]).where("id != head").select(F.col("id").alias("a"), F.col("head").alias("b"))
    heads = usable.join(same.withColumnRenamed("head", "id"), ["id", "set_a", "set_b", "n_shingles"], "left_semi").dropDuplicates(["id"])
    heads = stored(heads.select("id", "n_shingles", "bands", "signature"), "near-heads")

    block = F.pmod(F.xxhash64("id"), "blocks").cast("long").alias("block")
    members = _buckets(heads).join(heads.select("id", "signature"), "id").select("bucket", block, "blocks", "id", "signature")
    met = members.repartition("bucket", "block").sortWithinPartitions("bucket", "block", "id")
    met = stored(met.mapInArrow(_leaders(percent / 100), "bucket long, a long, b long"), "near-leaders")
    leaders = met.where("bucket IS NOT NULL")
    first = leaders.groupBy("bucket").agg(F.min("a").alias("b"))
    loose = met.where("bucket IS NULL").select("a", "b").unionByName(leaders.drop("b").join(first, "bucket").select("a", "b"))
    families = connected_components(loose.distinct()).withColumnRenamed("node", "id").withColumnRenamed("root", "family")

    placed = heads.select("id", "n_shingles", "signature").join(families, "id")
    sizes = placed.groupBy("family").agg(F.ceil(F.sum("n_shingles") / FAMILY_BLOCK).alias("blocks"))
    placed = placed.join(sizes, "family").select("id", "family", "signature", "blocks", block)
    with_text = rows.join(placed, "id").mapInArrow(
        _members(shingle_words), "id long, family long, signature binary, blocks long, block long, members binary")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    paired = with_text.select("*", other).select(
        "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "members", "signature")
    paired = paired.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
    links = paired.mapInArrow(_verify(percent), "a long, b long")
    groups = connected_components(links.unionByName(equal))
    return signed.select("id", "n_shingles").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "id").alias("component_id"),
        F.coalesce(F.col("root") == F.col("id"), F.lit(True)).alias("kept"))
