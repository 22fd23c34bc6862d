"""Language-model scores from a weighted backoff automaton over words.

A state is a context of up to two words that the training texts contain.  It has
an arc for every word seen after it, and a failure arc to the next shorter
context that carries the probability of all other words.  A text is read from
left to right: the automaton follows the arc of each word, takes failure arcs
where there is none, and adds up the logarithms of the weights.

All words, pairs and triples of the training texts are counted, so the automaton
grows with the corpus and stays distributed.  Texts are packed into chunks.  Each
chunk sends its distinct n-grams, known by hashes, to buckets, which add up the
counts of all chunks and send them back.  A chunk then has every arc that its own
texts can meet and builds that part of the automaton.  A row holds all n-grams
that go from one chunk to one bucket, so there are never more rows than n-grams.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmetrics.llm import words as W
from newsmetrics.llm.common import stored

#: Words of the longest n-grams.
LONGEST = 3
#: Bytes of text in a chunk; a longer text is a chunk of its own.
CHUNK_BYTES = 3 << 20
#: Bytes of text per bucket.
BUCKET_BYTES = 16 << 20
#: Tokens for which one automaton is built.
WALK = 100_000
#: The end of a text, a token that no word's hash equals but by chance.
END = W.mix(np.array([0x656E64], np.uint64))

_BITS = 54  # of an n-gram's key: 52 of its hash, then its number of words
_STEP = 16  # sizes of counts told apart per doubling


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, their first bytes together, then their second ones, and so on."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T))


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data), dtype=np.uint64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole rows with about CHUNK_BYTES of text at a time."""
    for batch in batches:
        offsets = W.text_buffers(batch.column("content"))[1]
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per token the keys of the n-grams that end with it, and where each text begins.

    Row n - 1 has the n-grams of n words, 0 where the text has fewer words so far.
    Every text ends with an end token.
    """
    tokens, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for block in W.blocks(texts, W.NON_SPACE):
        tokens.append(np.insert(block.hashes, block.bounds[1:], END[0]))
        sizes.append(np.diff(block.bounds) + 1)
    words, bounds = np.concatenate(tokens), np.cumsum(np.concatenate(sizes))
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    keys = np.zeros((LONGEST, len(words)), np.uint64)
    for n in range(1, min(LONGEST, len(words)) + 1):
        keys[n - 1, n - 1:] = W.window_hashes(words, n) >> np.uint64(66 - _BITS) << np.uint64(2) | np.uint64(n)
        keys[n - 1, place < n - 1] = 0
    return keys, bounds


def _deal(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The buckets of sorted keys and the part that belongs to each."""
    bucket = (keys >> np.uint64(_BITS - bits)).astype(np.int64)
    firsts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for a, b in zip(firsts.tolist(), [*firsts[1:].tolist(), len(keys)]):
        yield int(bucket[a]), slice(a, b)


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(chunk)
        size = W.text_buffers(chunk.column("content"))[1]
        yield pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().int >> 65], pa.int64()), pa.array([int(size[-1] - size[0])], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
            names=["chunk", "bytes", "texts"])


def _unpack_texts(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed).read_next_batch()


def _count(bits: int):
    """Per chunk and bucket the distinct n-grams and how often training texts have them."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, packed in zip(batch.column("chunk").to_pylist(), batch.column("texts")):
                texts = _unpack_texts(packed.as_buffer())
                keys, bounds = _keys(texts.column("content"))
                learn = np.repeat(texts.column("learn").to_numpy(zero_copy_only=False).astype(np.int8), np.diff(bounds))
                order = np.argsort(keys, axis=None)
                ordered = keys.ravel()[order]
                firsts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
                counts = np.add.reduceat(np.broadcast_to(learn, keys.shape).ravel()[order], firsts, dtype=np.int64)
                distinct = ordered[firsts]
                rows = [(name, bucket, _pack_sorted(distinct[part]), _pack(counts[part])) for bucket, part in _deal(distinct, bits)]
                kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names=["chunk", "bucket", "keys", "counts"])
    return task


def _sizes(keys: np.ndarray, counts: np.ndarray) -> list[dict[str, int]]:
    """How many n-grams of each length have counts of each size, and how often they occur."""
    found = []
    for n in range(1, LONGEST + 1):
        own = counts[((keys & np.uint64(3)) == n) & (counts > 0)]
        size = (np.log2(own) * _STEP).astype(np.int64)
        grams, total = np.bincount(size), np.bincount(size, own)
        found += [{"words": n, "size": k, "grams": int(grams[k]), "n": int(total[k])} for k in np.flatnonzero(grams).tolist()]
    return found


def _add_up(pieces: pa.Table) -> pa.Table:
    """Answer every chunk with the total counts of the n-grams that it sent to this bucket."""
    sent = [_unpack_sorted(x) for x in pieces["keys"].to_pylist()]
    keys, place = np.unique(np.concatenate(sent), return_inverse=True)
    counts = np.zeros(len(keys), np.int64)
    np.add.at(counts, place, np.concatenate([_unpack(x) for x in pieces["counts"].to_pylist()]).astype(np.int64))
    counts[keys == 0] = 0
    ends = np.cumsum([len(x) for x in sent])
    answers = [_pack(counts[place[b - len(x):b]]) for x, b in zip(sent, ends)]
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("words", "size", "grams", "n")]))
    return pa.table({"chunk": pieces["chunk"], "bucket": pieces["bucket"], "counts": pa.array(answers, pa.binary()),
                     "sizes": pa.array([_sizes(keys, counts)] + [None] * (len(answers) - 1), kind)})


@dataclass
class Weights:
    """Totals over all training words, and how much each context leaves to its failure arc.

    A context met c times gives mass / (c + mass) to its failure arc, the rest to
    its own arcs.  ``masses`` has one mass per length of n-grams.
    """

    total: int
    distinct: int
    masses: list[float]

    @classmethod
    def of(cls, sizes: list[dict[int, tuple[int, int]]]) -> Weights:
        """From the n-grams and occurrences per size of count, for each length.

        The share of all occurrences that are n-grams seen once tells how likely
        the next n-gram is a new one; the mass of a length is the one with which
        all contexts together leave that share to their failure arcs.
        """
        total, masses = sum(n for _, n in sizes[0].values()), []
        for contexts, held in zip([{0: (1, total)} if total else {}, *sizes], sizes):
            once, low, high = held.get(0, (0, 0))[0], -10.0, 30.0
            for _ in range(60):
                middle = (low + high) / 2
                left = sum(n / (n / g + 2 ** middle) * 2 ** middle for g, n in contexts.values())
                low, high = (middle, high) if left < once else (low, middle)
            masses.append(2 ** low)
        return cls(total, sum(g for g, _ in sizes[0].values()), masses)

    def smoothed(self, n: int, counts: np.ndarray, contexts: np.ndarray | int, shorter: np.ndarray | float) -> np.ndarray:
        """Probability of n-grams with these counts, given that after the next shorter context."""
        return (counts + self.masses[n - 1] * shorter) / (contexts + self.masses[n - 1])

    def failure(self, n: int, contexts: np.ndarray) -> np.ndarray:
        """Weight of the failure arcs of contexts of n - 1 words."""
        return self.masses[n - 1] / (contexts + self.masses[n - 1])

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.1) / (self.total + 0.1 * (self.distinct + 1)))


ROOT = 0


class Automaton:
    """States, arcs and failure arcs for the n-grams of some texts.

    ``arcs`` finds the arc of a state and a word; ``weights`` and ``targets``
    belong to arcs, ``fail_weights`` and ``fail_targets`` to states.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, weights: Weights) -> None:
        """``grams`` has the numbers, ``counts`` the training counts of the n-grams that end with each token.

        Row n - 1 is for n words; a count is -1 where the text has fewer words so far.
        """
        states, words = int(grams.max(initial=0)) + 2, grams[0]
        self.width = states
        fail_weights, fail_targets = np.zeros(states), np.zeros(states, np.int64)
        keys, logs, targets = [], [], []
        shorter, before, known = 1 / (weights.distinct + 1), np.full(len(words), weights.total), np.ones(len(words), bool)
        state = np.zeros(len(words), np.int64)
        for n in range(1, LONGEST + 1):
            count = np.maximum(counts[n - 1], 0)
            shorter = weights.smoothed(n, count, before, shorter)
            has_arc = known if n == 1 else count > 0
            # An arc leads to the longest context that its n-gram ends with.
            own = np.where(count > 0, grams[n - 1] + 1, ROOT) if n < LONGEST else grams[n - 2] + 1
            keys.append((state * states + words)[has_arc])
            logs.append(np.log10(shorter)[has_arc])
            targets.append(own[has_arc])
            if n < LONGEST:
                seen = count > 0
                fail_weights[own[seen]] = np.log10(weights.failure(n + 1, count[seen]))
                fail_targets[own[seen]] = grams[n - 2][seen] + 1 if n > 1 else ROOT
                state, before = np.roll(own, 1), np.roll(count, 1)
        self.arcs = dict(zip(np.concatenate(keys).tolist(), range(sum(map(len, keys)))))
        self.weights, self.targets = np.concatenate(logs).tolist(), np.concatenate(targets).tolist()
        self.fail_weights, self.fail_targets = fail_weights.tolist(), fail_targets.tolist()

    def walk(self, words: list[int]) -> float:
        """Log probability of a text, read word by word from the root."""
        arcs, weights, targets, width = self.arcs.get, self.weights, self.targets, self.width
        state, total = ROOT, 0.0
        for word in words:
            while (arc := arcs(state * width + word)) is None:
                total += self.fail_weights[state]
                state = self.fail_targets[state]
            total += weights[arc]
            state = targets[arc]
        return total


def walk_texts(keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray, weights: Weights) -> list[float]:
    """Scores of texts whose tokens lie between ``bounds``; one automaton serves many short texts."""
    scores, first = [], 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + WALK, side="right")) - 1)
        part = slice(bounds[first], bounds[last])
        grams = np.unique(keys[:, part], return_inverse=True)[1].reshape(LONGEST, -1)
        automaton = Automaton(grams, counts[:, part], weights)
        words = grams[0].tolist()
        scores += [automaton.walk(words[a:b]) for a, b in zip((bounds[first:last] - bounds[first]).tolist(), (bounds[first + 1:last + 1] - bounds[first]).tolist())]
        first = last
    return scores


@dataclass
class CountedCorpus:
    """Packed texts, the training counts of their n-grams, and the weights of the automaton."""

    texts: DataFrame
    counts: DataFrame
    weights: Weights
    id_type: str


def count_ngrams(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> CountedCorpus:
    """Count the words, pairs and triples of all whole texts for which ``learn`` is true.

    Words are separated by ASCII white space, with A-Z in lower case; every
    text, null and empty ones included, ends with one end token.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("content"))
    texts = stored(rows.mapInArrow(_pack_texts, "chunk long, bytes long, texts binary"), "lm-texts")
    size = texts.agg(F.sum("bytes")).first()[0] or 0
    bits = max(1, (size // BUCKET_BYTES).bit_length())
    pieces = texts.select("chunk", "texts").mapInArrow(_count(bits), "chunk long, bucket int, keys binary, counts binary")
    answers = stored(pieces.groupBy("bucket").applyInArrow(
        _add_up, "chunk long, bucket int, counts binary, sizes array<struct<words:long,size:long,grams:long,n:long>>"), "lm-counts")
    sizes: list[dict[int, tuple[int, int]]] = [{} for _ in range(LONGEST)]
    for r in answers.select(F.inline("sizes")).groupBy("words", "size").agg(F.sum("grams").alias("grams"), F.sum("n").alias("n")).collect():
        sizes[r["words"] - 1][r["size"]] = (r["grams"], r["n"])
    return CountedCorpus(texts.drop("bytes"), answers.drop("sizes"), Weights.of(sizes), rows.schema["id"].dataType.simpleString())


def _score(weights: Weights):
    def chunk(packed: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _unpack_texts(packed["texts"][0].as_buffer())
        keys, bounds = _keys(texts.column("content"))
        distinct, place = np.unique(keys, return_inverse=True)
        counts = np.concatenate([_unpack(x) for x in answers.sort_by("bucket")["counts"].to_pylist()]).astype(np.int64)
        if len(counts) != len(distinct):
            raise ValueError("the counts of a chunk of texts are not complete")
        counts = np.where(keys > 0, counts[place].reshape(keys.shape), -1)
        del distinct, place
        add = lambda values: pa.array(np.add.reduceat(values, bounds[:-1]))
        return pa.table({"id": texts.column("id"), "n_tokens": pa.array(np.diff(bounds)), "n_known": add((counts[0] > 0).astype(np.int64)),
                         "base_score": add(weights.base(counts[0])), "score": pa.array(walk_texts(keys, counts, bounds, weights))})
    return chunk


def score_texts(corpus: CountedCorpus) -> DataFrame:
    """Log10 probabilities of every whole text under the automaton and under plain word counts.

    Returns one row per row of the counted documents: their identifier as
    ``id``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``base_score`` (add-0.1 smoothed counts) and ``score`` (the
    automaton's).  Null and empty texts consist of their end.  All words unseen
    in training are one unknown word.  Repeated rows are scored alike; other
    columns are not read.
    """
    return corpus.texts.groupBy("chunk").cogroup(corpus.counts.groupBy("chunk")).applyInArrow(
        _score(corpus.weights), f"id {corpus.id_type}, n_tokens long, n_known long, base_score double, score double")
