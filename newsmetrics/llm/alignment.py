"""Align the tokens of two tokenizers over the same text by coalescing their byte ranges.

All tokens of both sides are sorted by start; a running maximum of their ends
breaks them into groups wherever a token starts at or behind everything before
it.  Within a group the tokens that overlap form pairs; pairs that end together
are *links*, the matches from which a vocabulary of one tokenizer can be
carried over to the other.  Everything works on arrays of many texts at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmetrics.llm.common import stored
from newsmetrics.llm.token_files import TextEncoder

#: Bytes of text that are aligned in one step; a longer text is one step of its own.
STEP_BYTES = 1 << 20

_COLUMNS = "id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"


class PlainEncoder(TextEncoder):
    """Byte-level BPE ids; strings of special tokens inside a text are plain text."""

    def __init__(self, path: str) -> None:
        super().__init__(path, 4)
        self.tokenizer.encode_special_tokens = True
        self.added = []

    def token_bytes(self) -> list[bytes]:
        """The bytes of each token; every byte is written as one printable character."""
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        value = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        names = (self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size()))
        return [bytes(value[c] for c in name) if all(c in value for c in name) else name.encode() for name in names]


class PieceEncoder(TextEncoder):
    """Sentence-piece ids of texts that start with the space which the model puts before a text.

    Texts are cut before white space that follows other text: no piece of the
    vocabulary reaches across such a place.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.separable = not any("▁" in name.lstrip("▁") for name in names)
        self.bytes = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                      for i, name in enumerate(names)]
        self.kind = "<u4"
        self._forget()

    def token_bytes(self) -> list[bytes]:
        return self.bytes

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data), bool)
        if self.separable:
            cut[1:] = (data[1:] == 32) & (data[:-1] != 32)
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        return np.flatnonzero(cut)

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        # The model gives an empty text no token, not even for the space before it.
        found = self.model.encode([piece[1:] for piece in pieces], num_threads=1)
        return [ids or [self.model.piece_to_id("▁")] for ids in found]


@lru_cache(maxsize=1)
def _sides(path_a: str, path_b: str) -> tuple:
    """Both encoders with their token bytes and lengths, kept by the Python worker between tasks."""
    found = []
    for encoder in (PlainEncoder(path_a), PieceEncoder(path_b)):
        tokens = encoder.token_bytes()
        found.append((encoder, tokens, np.array([len(t) for t in tokens], np.int64)))
    return tuple(found)


def coalesce(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of all tokens by start, and the group of each in that order."""
    order = np.lexsort((side, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.append(False, starts[order][1:] >= reach[:-1]) if len(order) else np.zeros(0, bool)
    return order, np.cumsum(breaks)


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens of two gapless rows over the same bytes whose ranges overlap."""
    starts_a = np.append(0, ends_a[:-1])
    first = np.searchsorted(ends_b, starts_a, side="right")
    last = np.searchsorted(ends_b, ends_a, side="left") + 1
    count = last - first
    a = np.repeat(np.arange(len(ends_a)), count)
    return a, np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(a))


def _digits(ids: np.ndarray, separators: np.ndarray) -> np.ndarray:
    """Decimal numbers, each followed by its separator; one row a number, unused bytes zero."""
    width = len(str(int(ids.max(initial=0))))
    out = np.zeros((len(ids), width + 1), np.uint8)
    rest = ids.astype(np.int64)
    for k in range(width - 1, -1, -1):
        out[:, k] = np.where((rest > 0) | (k == width - 1), rest % 10 + 48, 0)
        rest = rest // 10
    out[:, width] = separators
    return out


def align(ids_a: list[np.ndarray], ids_b: list[np.ndarray], sizes_a: np.ndarray, sizes_b: np.ndarray) -> Iterator[tuple]:
    """Align texts that both sides cover byte by byte.

    Yields per text: number of groups, groups as text (``a1,a2|b1;a3|b2``), and
    the ids of the linked tokens of both sides.
    """
    a, b = np.concatenate(ids_a).astype(np.int64), np.concatenate(ids_b).astype(np.int64)
    ends_a, ends_b = np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b])
    side = np.repeat([0, 1], [len(a), len(b)])
    ends = np.concatenate([ends_a, ends_b])
    order, group = coalesce(ends - np.concatenate([sizes_a[a], sizes_b[b]]), ends, side)

    # Within each group first the tokens of A, then those of B.
    place = np.lexsort((side[order], group))
    side, group, ids = side[order][place], group[place], np.concatenate([a, b])[order][place]
    new_group, new_side = np.append(group[1:] != group[:-1], True), np.append(side[1:] != side[:-1], True)
    shown = _digits(ids, np.where(new_group, ord(";"), np.where(new_side, ord("|"), ord(","))))
    written = np.concatenate([[0], np.cumsum((shown != 0).sum(axis=1))])
    text = shown[shown != 0].tobytes()

    pair_a, pair_b = overlaps(ends_a, ends_b)
    linked = ends_a[pair_a] == ends_b[pair_b]
    pair_a, pair_b = pair_a[linked], pair_b[linked]
    bounds_a = np.cumsum([0, *map(len, ids_a)])
    bounds = bounds_a + np.cumsum([0, *map(len, ids_b)])
    links = np.searchsorted(pair_a, bounds_a)
    groups = np.append(group, group[-1] + 1)[bounds]
    for k in range(len(ids_a)):
        yield (int(groups[k + 1] - groups[k]), text[written[bounds[k]]:written[bounds[k + 1]] - 1],
               a[pair_a[links[k]:links[k + 1]]], b[pair_b[links[k]:links[k + 1]]])


def _aligner(path_a: str, path_b: str):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encode_a, bytes_a, sizes_a), (encode_b, bytes_b, sizes_b) = _sides(path_a, path_b)

        def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            spaced, held, size, done = batch.column("spaced"), [], 0, 0
            for text, a, b in zip(spaced, encode_a.encode(spaced), encode_b.encode(spaced)):
                raw = text.as_buffer().to_pybytes()
                same = raw and b"".join([bytes_a[i] for i in a.tolist()]) == raw == b"".join([bytes_b[i] for i in b.tolist()])
                held.append((a, b) if same else None)
                size += len(raw)
                if size >= STEP_BYTES:
                    yield emit(batch, done, held)
                    done, held, size = done + len(held), [], 0
            yield emit(batch, done, held)

        def emit(batch: pa.RecordBatch, first: int, held: list) -> pa.RecordBatch:
            some = [x for x in held if x]
            found = align([a for a, _ in some], [b for _, b in some], sizes_a, sizes_b) if some else iter(())
            out = []
            for x in held:
                if not x:
                    out.append((0, 0, 0, "", b""))
                    continue
                groups, text, a, b = next(found)
                codes = (a * len(sizes_b) + b).astype("<i8" if len(sizes_a) * len(sizes_b) >> 32 else "<u4")
                out.append((len(x[0]), len(x[1]), groups, hashlib.sha256(text).hexdigest(), codes.tobytes()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [batch.column("id").slice(first, len(held)), *(pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds))],
                names=["id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

        for batch in batches:
            yield from rows(batch)
    return task


def _count_pairs(kind: str):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column(0).to_pylist()), kind)
            pairs, counts = np.unique(codes, return_counts=True)
            merged, where = np.unique(np.concatenate([total[0], pairs.astype(np.int64)]), return_inverse=True)
            sums = np.zeros(len(merged), np.int64)
            np.add.at(sums, where, np.concatenate([total[1], counts]))
            total = merged, sums
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in total], names=["pair", "n"])
    return task


def _rate(kind: str, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for links in batch.column("links").to_pylist():
                at = np.searchsorted(pairs, np.frombuffer(links, kind))
                out.append((len(at), int(best[at].sum()), int(counts[at].sum())))
            kept = batch.drop_columns(["links"])
            rated = [pa.array([r[k] for r in out], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([*kept.columns, *rated], names=[*kept.schema.names, "n_links", "n_best", "count_sum"])
    return task


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align a byte-level BPE tokenizer (A) with a sentence-piece model (B) on every whole text.

    Both encode the text with a space before it and without special tokens.  Of
    two linked tokens one's text ends with the other's, so the two vocabularies
    bound the number of different linked pairs (some hundred thousand), however
    large the corpus; only their counts are gathered and sent to all tasks.

    Returns one row per input row: ``id_col``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most frequent
    one of its B token in the corpus, ties included), ``count_sum`` (corpus-wide
    counts of its links' pairs, added up) and ``groups_sha256`` (of the groups
    written as ``a1,a2|b1;a3|b2``).  A null or empty text, and one that a
    tokenizer does not give back byte by byte, has no tokens: zeros and an empty
    string.  Other columns are not read.  An empty table gives none.
    """
    (_, tokens_a, _), (_, tokens_b, _) = _sides(path_a, path_b)
    kind = "<i8" if len(tokens_a) * len(tokens_b) >> 32 else "<u4"
    spaced = F.when(F.col(text_col) != "", F.concat(F.lit(" "), F.col(text_col))).otherwise("")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), spaced.alias("spaced"))
    aligned = stored(rows.mapInArrow(_aligner(path_a, path_b), _COLUMNS), "aligned")
    counted = aligned.select("links").mapInArrow(_count_pairs(kind), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    table = counted.toArrow().sort_by("pair")
    pairs, counts = table.column("pair").to_numpy(), table.column("n").to_numpy()
    highest = np.zeros(len(tokens_b), np.int64)
    np.maximum.at(highest, pairs % len(tokens_b), counts)
    best = counts == highest[pairs % len(tokens_b)]
    rated = aligned.mapInArrow(_rate(kind, pairs, counts, best), _COLUMNS.replace("links binary", "n_links long, n_best long, count_sum long"))
    return rated.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
