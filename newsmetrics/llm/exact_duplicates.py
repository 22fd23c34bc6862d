"""Exact duplicates: full texts meet in compressed tries that remember an owner.

Every task first folds its own texts, so a text copied a billion times leaves
each task once.  The distinct texts are then dealt out by length and content
hash.  A task reads its share ordered by subtree (length and the first hash
bits), inserts the full byte strings into a Patricia trie, and hands a subtree
on as soon as the next one begins: Spark's external sort holds what is still
to come, and memory holds one subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text that a task folds before it hands its distinct texts on.
FOLD_BYTES = 48 << 20

_FOUND = "length long, digest binary, subtree int, content binary, owner long, copies long"


class PatriciaOwners:
    """A compressed radix trie over byte strings; each terminal node has an owner and a count.

    A node is ``[label, children, owner, copies]``; ``children`` maps a first
    byte to a node and ``copies`` is 0 where no string ends.
    """

    def __init__(self, better=min) -> None:
        self.root: list = [b"", {}, None, 0]
        self.better = better
        self.held = 0

    def insert(self, text: bytes, owner: int | None, copies: int = 1) -> None:
        node, at, size = self.root, 0, len(text)
        while at < size:
            child = node[1].get(text[at])
            if child is None:
                node[1][text[at]] = [text[at:], {}, owner, copies]
                self.held += size - at
                return
            label = child[0]
            if text.startswith(label, at):
                node, at = child, at + len(label)
                continue
            shared = _shared(label, text, at)
            upper = [label[:shared], {label[shared]: child}, None, 0]
            child[0] = label[shared:]
            node[1][text[at]] = upper
            node, at = upper, at + shared
        known = [x for x in (node[2], owner) if x is not None]
        node[2] = self.better(known) if known else None
        node[3] += copies

    def items(self) -> Iterator[tuple[bytes, int | None, int]]:
        waiting = [(b"", self.root)]
        while waiting:
            prefix, (label, children, owner, copies) = waiting.pop()
            text = prefix + label
            if copies:
                yield text, owner, copies
            waiting.extend((text, child) for child in children.values())


def _shared(label: bytes, text: bytes, at: int) -> int:
    """Length of the common prefix of ``label`` and ``text[at:]``, found by halving."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[:middle] == text[at:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def normalise(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case; a null text counts as empty."""
    return (text or "").encode().lower()


def _rows(found: list[tuple[bytes, int | None, int]]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("length", pa.int64()), ("digest", pa.binary()), ("subtree", pa.int32()),
                        ("content", pa.binary()), ("owner", pa.int64()), ("copies", pa.int64())])
    for i in range(0, len(found), 500):
        part = found[i:i + 500]
        digests = [hashlib.sha256(t).digest() for t, _, _ in part]
        yield pa.RecordBatch.from_arrays([
            pa.array([len(t) for t, _, _ in part], pa.int64()), pa.array(digests, pa.binary()),
            pa.array([int.from_bytes(d[:2], "big") for d in digests], pa.int32()),
            pa.array([t for t, _, _ in part], pa.binary()), pa.array([o for _, o, _ in part], pa.int64()),
            pa.array([c for _, _, c in part], pa.int64())], schema=schema)


def _fold_task(better):
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaOwners(better)
        for batch in batches:
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                trie.insert(normalise(text.as_py()), owner)
                if trie.held > FOLD_BYTES:
                    yield from _rows(list(trie.items()))
                    trie = PatriciaOwners(better)
        yield from _rows(list(trie.items()))
    return fold


def _merge_task(better):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def owners(trie: PatriciaOwners) -> pa.RecordBatch:
            found = list(trie.items())
            return pa.RecordBatch.from_arrays([
                pa.array([hashlib.sha256(t).digest() for t, _, _ in found], pa.binary()),
                pa.array([o for _, o, _ in found], pa.int64()), pa.array([c for _, _, c in found], pa.int64())],
                names=["digest", "keep_id", "group_size"])

        trie, subtree = PatriciaOwners(better), None
        for batch in batches:
            for length, part, text, owner, copies in zip(*(batch.column(c).to_pylist() for c in ("length", "subtree", "content", "owner", "copies"))):
                if (length, part) != subtree:
                    if subtree is not None:
                        yield owners(trie)
                    trie, subtree = PatriciaOwners(better), (length, part)
                trie.insert(text, owner, copies)
        if subtree is not None:
            yield owners(trie)
    return merge


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(normalise(t.as_py())).digest() for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())], names=["row_id", "digest"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Group rows whose texts are equal after lower-casing A-Z, and name each group's owner.

    Returns one row per input row: ``id_col``, ``keep_id`` (the group's
    smallest identifier, or largest with ``keep="largest"``), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.  Other columns of
    ``docs`` are not read.  Null texts count as empty, so they form a group
    with the empty ones.  Rows that repeat an identifier count each for
    themselves and are all kept if theirs is the owner.  A null identifier
    never owns a group that has another; a group of null identifiers alone
    has a null owner and all its rows are kept.  An empty table gives none.
    """
    better = {"smallest": min, "largest": max}[keep]
    rows = docs.select(F.col(id_col).cast("long").alias("row_id"), F.col(text_col).alias("content"))
    folded = rows.mapInArrow(_fold_task(better), _FOUND)
    placed = folded.repartition("length", "subtree").sortWithinPartitions("length", "subtree").drop("digest")
    owners = placed.mapInArrow(_merge_task(better), "digest binary, keep_id long, group_size long")
    own = rows.mapInArrow(_digests, "row_id long, digest binary")
    return own.join(owners, "digest").select(
        F.col("row_id").alias(id_col), "keep_id", "group_size",
        F.col("row_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
