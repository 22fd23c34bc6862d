"""Toxicity scores from a subsequence string kernel and a support vector machine.

Two words are compared by the letter triples they share in order, gaps
allowed: each triple counts ``DECAY`` to the power of its extent in letters.
Marks inside a word are no letters, so "i-d-i-o-t" is the word itself; a digit
stands for one unknown letter, and letters written apart are one word.  A
sentence is described by its best match with each of some landmark words (the
Nyström method: the landmarks' own kernel matrix turns these values into
coordinates), and a linear SVM over the coordinates scores it.  A document is as
toxic as its worst sentence.

Labels are known per document.  Training therefore picks, round by round, the
sentence of each toxic document that the current model finds worst.  Landmarks
with a letter slipped in, doubled or hidden are further toxic examples.  Words are
counted and sentences compared on the executors; the driver sees only landmarks
and coordinates.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmetrics.llm import words as W
from newsmetrics.llm.common import labelled_sample, stored
from newsmetrics.llm.linear import logistic, sigmoid, squared_hinge_svm

#: Labelled documents to learn from, at most.
FIT_DOCUMENTS = 8_000
LANDMARKS = 96
DECAY = 0.7
#: Matches below this are taken for chance.
FLOOR = 0.5
#: The most typical landmarks, which are also learned with disguises.
DISGUISED = 12
#: Sentences of a document, those with the strongest matches, that training looks at.
SENTENCES = 4
SHARPNESS = 3

_STEPS = [(a, b) for b in range(2, 5) for a in range(1, b)]
#: a-z are 1 to 26, bytes of other letters 27 to 31; 0 stands for a hidden letter, -1 for no letter at all.
_CLASS = np.full(256, -1)
_CLASS[list(b"0123456789@$")] = 0
_CLASS[97:123] = np.arange(1, 27)
_CLASS[128:] = 27 + np.arange(128) % 5
_CODES = 1 << 15


def _triples(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, triple, weight) of every letter triple in order within the given words."""
    sizes = ends - starts
    word = np.repeat(np.arange(len(starts)), sizes)
    at = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    letters = _CLASS[data[at]]
    word, letters = word[letters >= 0], letters[letters >= 0]
    found = []
    for a, b in _STEPS:
        x, y, z = letters[:-b or None], letters[a:len(letters) - b + a], letters[b:]
        good = np.flatnonzero((x > 0) & (y > 0) & (z > 0) & (word[:len(x)] == word[b:]))
        found.append((word[good], x[good] << 10 | y[good] << 5 | z[good], np.full(len(good), DECAY ** (b + 1))))
    return tuple(np.concatenate(part) for part in zip(*found))


def _profiles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, triple, value) with equal triples of a word added up and each word of length 1."""
    word, code, weight = _triples(data, starts, ends)
    keys, place = np.unique(word * _CODES + code, return_inverse=True)
    value = np.bincount(place, weight, len(keys))
    word = keys // _CODES
    norm = np.sqrt(np.bincount(word, value ** 2, len(starts)))
    return word, keys % _CODES, value / norm[word]


@dataclass
class Landmarks:
    """Landmark words as columns of a table of triples."""

    table: np.ndarray
    most: np.ndarray

    @classmethod
    def of(cls, words: list[bytes]) -> Landmarks:
        data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
        word, code, value = _profiles(data, ends - [len(w) for w in words], ends)
        table = np.zeros((_CODES, len(words)), np.float32)
        table[code, word] = value
        return cls(table, table.max(axis=1))

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words with a kernel value of at least FLOOR for some landmark, and those values.

        Words are compared a few thousand at a time, which bounds the memory.
        """
        parts = [self._match(data, starts[i:i + 5000], ends[i:i + 5000]) for i in range(0, max(1, len(starts)), 5000)]
        return np.concatenate([near + 5000 * k for k, (near, _) in enumerate(parts)]), np.concatenate([kernel for _, kernel in parts])

    def _match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A cheap upper bound (best landmark per triple, least possible norm) rules most words out first."""
        word, code, weight = _triples(data, starts, ends)
        bound = np.bincount(word, weight * self.most[code], len(starts))
        norm = np.sqrt(np.bincount(word, weight ** 2, len(starts)))
        likely = np.flatnonzero(bound >= FLOOR * np.maximum(norm, 1e-9))
        if not len(likely):
            return likely, np.zeros((0, self.table.shape[1]))
        word, code, value = _profiles(data, starts[likely], ends[likely])
        kernel = np.zeros((len(likely), self.table.shape[1]))
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        kernel[word[firsts]] = np.add.reduceat(value.astype(np.float32)[:, None] * self.table[code], firsts, axis=0)
        some = kernel.max(axis=1) >= FLOOR
        return likely[some], np.where(kernel[some] >= FLOOR, kernel[some], 0) ** SHARPNESS


def _spelled_out(block: W.Block) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of three or more letters written apart, within one document."""
    single = (block.ends - block.starts == 1) & (_CLASS[block.data[block.starts]] >= 0)
    document = np.searchsorted(block.bounds, np.arange(len(single)), side="right")
    run = np.cumsum(np.append(True, ~(single[1:] & single[:-1] & (document[1:] == document[:-1])))[:len(single)])
    firsts = np.flatnonzero(np.diff(run, prepend=0))
    lasts = np.append(firsts[1:], len(single)) - 1
    long = lasts - firsts >= 2
    return block.starts[firsts[long]], block.ends[lasts[long]]


def sentence_matches(block: W.Block, landmarks: Landmarks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sentences with some match: their documents, numbers and best match per landmark."""
    apart = _spelled_out(block)
    starts, ends = np.concatenate([block.starts, apart[0]]), np.concatenate([block.ends, apart[1]])
    hashes = np.concatenate([block.hashes, W.range_hashes(block.data, *apart)])
    _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    distinct, kernel = landmarks.match(block.data, starts[first], ends[first])
    row = np.full(len(first), -1)
    row[distinct] = np.arange(len(distinct))
    row = row[place]
    at = np.flatnonzero(row >= 0)
    at = at[np.argsort(starts[at], kind="stable")]
    stops = np.flatnonzero(np.isin(block.data, list(b".!?\n")))
    document = np.searchsorted(block.offsets, starts[at], side="right") - 1
    sentence = np.searchsorted(stops, starts[at]) + document
    if not len(at):
        return document, sentence, kernel[:0]
    firsts = np.flatnonzero(np.diff(sentence, prepend=-1))
    return document[firsts], sentence[firsts], np.maximum.reduceat(kernel[row[at]], firsts, axis=0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each label have each word of four bytes or more."""
    for batch in batches:
        seen: Counter = Counter()
        labels = batch.column("label").to_pylist()
        for block in W.blocks(batch.column("content"), W.LETTERS):
            for d in range(block.documents):
                label = labels[block.first + d]
                seen.update({(block.word(i), label) for i in range(block.bounds[d], block.bounds[d + 1]) if block.ends[i] - block.starts[i] > 3})
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in seen], pa.binary()), pa.array([k for _, k in seen], pa.int32()), pa.array(seen.values(), pa.int64())],
            names=["word", "label", "n"])


def _close_words(landmarks: Landmarks):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            ends = np.cumsum([len(w) for w in words], dtype=np.int64)
            near, kernel = landmarks.match(np.frombuffer(b"".join(words), np.uint8), ends - np.array([len(w) for w in words], np.int64), ends)
            yield pa.RecordBatch.from_arrays([batch.column("word").take(pa.array(near)), pa.array(kernel.max(axis=1, initial=0) * batch.column("clean").to_numpy()[near])], names=["word", "weight"])
    return task


def choose_landmarks(sample: DataFrame, toxic: int, clean: int, count: int = LANDMARKS) -> tuple[list[bytes], list[bytes]]:
    """Words typical of toxic documents, and the clean words most like them.

    ``sample`` has ``label`` and ``content``; ``toxic`` and ``clean`` are its documents of each label.
    """
    a, b = F.col("toxic") / toxic, F.col("clean") / clean
    words = sample.mapInArrow(_count_words, "word binary, label int, n long").groupBy("word").agg(
        F.coalesce(F.sum(F.when(F.col("label") == 1, F.col("n"))), F.lit(0)).alias("toxic"),
        F.coalesce(F.sum(F.when(F.col("label") == 0, F.col("n"))), F.lit(0)).alias("clean"))
    words = stored(words.withColumn("lift", (a - b) / F.sqrt(a + b + F.lit(2 / toxic))).withColumn("typical", a > 3 * b), "toxic-words")
    bad = [bytes(r[0]) for r in words.where("typical").orderBy(F.desc("lift"), "word").limit(2 * count // 3).select("word").collect()]
    if not bad:
        return [], []
    others = words.where("lift <= 0").select("word", "clean").mapInArrow(_close_words(Landmarks.of(bad)), "word binary, weight double")
    return bad, [bytes(r[0]) for r in others.orderBy(F.desc("weight"), "word").limit(count - len(bad)).collect()]


def disguises(word: bytes) -> list[bytes]:
    """The word with a letter slipped in, doubled or hidden, near its middle."""
    k = len(word) // 2
    return [word[:k] + b"x" + word[k:], word[:k] + b"e" + word[k:], word[:k] + word[k - 1:], word[:k] + b"0" + word[k + 1:]]


@dataclass
class ToxicityModel:
    """Landmarks, their SVM weights and the scale that turns margins into probabilities."""

    landmarks: Landmarks | None
    weights: np.ndarray
    bias: float
    scale: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The worst sentence's margin per text; a text without matches has the bias."""
        out = np.full(len(texts), self.bias)
        if self.landmarks:
            for block in W.blocks(texts, W.NON_SPACE):
                document, _, best = sentence_matches(block, self.landmarks)
                np.maximum.at(out, block.first + document, best @ self.weights + self.bias)
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.scale[0] * self.margins(texts) + self.scale[1])


def _describe(landmarks: Landmarks):
    """The strongest sentences of each document as matches with the landmarks."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in W.blocks(batch.column("content"), W.NON_SPACE):
                document, _, best = sentence_matches(block, landmarks)
                order = np.lexsort((-np.linalg.norm(best, axis=1), document))
                nth = np.arange(len(order)) - np.searchsorted(document[order], document[order])
                rows += [(block.first + int(document[i]), best[i].astype(np.float32)) for i in order[nth < SENTENCES]]
            owner = pa.array([r for r, _ in rows], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(owner), pa.array([m.tobytes() for _, m in rows], pa.binary())], names=["id", "matches"])
    return task


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", rows: int = FIT_DOCUMENTS, rounds: int = 5) -> ToxicityModel:
    """Learn from about ``rows`` documents labelled 1 (toxic) or 0 at most.

    Without examples of both labels every text gets the share of toxic ones.
    """
    sample = labelled_sample(docs, labels, label_col, rows).select(
        F.col("__id").cast("long").alias("id"), F.col("__label").alias("label"), F.col("text").alias("content"))
    sample = stored(sample, "toxic-sample")
    known = sorted(sample.select("id", "label").collect())
    y = np.array([k[1] for k in known], np.int64)
    toxic, clean = int(y.sum()), int(len(y) - y.sum())
    bad, close = choose_landmarks(sample, toxic, clean) if toxic and clean else ([], [])
    share = (toxic + 0.5) / (len(y) + 1)
    if not bad:
        return ToxicityModel(None, np.zeros(0), 0.0, np.array([0.0, np.log(share / (1 - share))]))
    landmarks = Landmarks.of(bad + close)
    found = sorted(map(tuple, sample.mapInArrow(_describe(landmarks), "id long, matches binary").collect()))
    best = np.frombuffer(b"".join(m for _, m in found), np.float32).reshape(len(found), -1).astype(float)
    owner = np.searchsorted([k[0] for k in known], [i for i, _ in found])
    hidden = [v for word in bad[:DISGUISED] for v in disguises(word)]
    ends = np.cumsum([len(v) for v in hidden], dtype=np.int64)
    near, extra = landmarks.match(np.frombuffer(b"".join(hidden), np.uint8), ends - np.array([len(v) for v in hidden], np.int64), ends)

    # Coordinates in which the landmarks' kernel is the plain dot product.
    gram = (landmarks.table.T @ landmarks.table).astype(float)
    gram = np.where(gram >= FLOOR, gram, 0) ** SHARPNESS
    values, vectors = np.linalg.eigh(gram)
    basis = vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])
    # Every text also has an unremarkable sentence, and every disguised word is a text of its own.
    x = np.concatenate([best, np.zeros((len(y), best.shape[1])), extra]) @ basis
    owner = np.concatenate([owner, np.arange(len(y)), len(y) + np.arange(len(near))]).astype(np.int64)
    label = np.where(np.append(y, np.ones(len(near), np.int64))[owner] == 1, 1, -1)
    order, chosen = np.arange(len(owner)), np.linalg.norm(x, axis=1)
    for _ in range(rounds):
        ranked = np.lexsort((order, -chosen, owner))
        worst = ranked[np.flatnonzero(np.diff(owner[ranked], prepend=-1))]
        use = np.concatenate([worst[label[worst] == 1], np.flatnonzero(label == -1)])
        w = squared_hinge_svm(x[use], label[use])
        chosen = x @ w[:-1] + w[-1]
    top = np.full(len(y) + len(near), -np.inf)
    np.maximum.at(top, owner, chosen)
    scale = logistic(top[:len(y), None], y, ridge=1e-3)
    return ToxicityModel(landmarks, basis @ w[:-1], float(w[-1]), scale)


def _score(shared):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(shared.value.score(batch.column(batch.num_columns - 1)))],
                                             names=[*batch.schema.names[:-1], "score"])
    return task


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``id_col`` and ``score`` (probability that it is toxic).

    Null and empty texts score like texts without any suspicious word.  One row
    per input row, repeated rows included; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("content"))
    return rows.mapInArrow(_score(shared), f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
