"""Document quality by co-training a text classifier and a metadata classifier.

Two logistic regressions see different sides of a document: its characters and
words, and its metadata (source, language, recorded length).  Starting from the
labelled rows, each round lets either one label all unlabelled documents it is
sure of, as a teacher for the other.  These lessons are summed up where the
documents are: only the slope and curvature of their loss reach the pupil, so
every unlabelled document counts and none is collected.  A view teaches only
while its sure answers prove right on labelled rows set aside.  At the end both
views are calibrated on those rows and combined, and every document is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsmetrics.llm import words as W
from newsmetrics.llm.common import labelled_sample, stored
from newsmetrics.llm.linear import Bowl, logistic, sigmoid

#: Labelled documents to learn from, at most.
FIT_DOCUMENTS = 6_000
ROUNDS = 4
#: How sure a view must be of a pseudo-label, and how often such answers must be right.
SURE, RIGHT = 0.95, 0.9
#: What all lessons of a round weigh together, against the labelled rows.
TRUST = 0.3
#: Documents whose features a task holds at a time.
ROWS_AT_ONCE = 1_000

_METADATA = ("source", "lang", "n_chars")
_HASHED = 64


def text_features(texts: pa.Array) -> np.ndarray:
    """Character shares, word repetition and line shape of each whole text."""
    rows = []
    for _, data, offsets in W.raw_blocks(texts):
        block = next(W.blocks(pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(np.ascontiguousarray(data))), W.NON_SPACE))
        for d in range(block.documents):
            raw = data[offsets[d]:offsets[d + 1]]
            words = block.hashes[block.bounds[d]:block.bounds[d + 1]]
            n, w = max(1, len(raw)), max(1, len(words))
            share = np.bincount(raw, minlength=256) / n
            plain = share[33:65].tolist() + share[91:97].tolist() + share[123:127].tolist()
            rows.append(plain + [share[65:91].sum(), share[97:123].sum(), share[128:].sum(), share[10], share[32],
                                 len(np.unique(words)) / w, (words[1:] == words[:-1]).sum() / w, np.log1p(len(words)) / 10, n / w / 10, not len(words)])
    return np.sqrt(np.array(rows, float).reshape(len(texts), -1))


def metadata_features(source: list, lang: list, n_chars: list) -> np.ndarray:
    """Hashed source and language, and the recorded length."""
    out = np.zeros((len(source), 2 * _HASHED + 3))
    for k, values in enumerate((source, lang)):
        names = [b"" if v is None else b"=" + str(v).encode() for v in values]
        distinct = sorted(set(names))
        place = dict(zip(distinct, (W.hash_words([n or b"?" for n in distinct]) % np.uint64(_HASHED)).tolist())) if distinct else {}
        out[np.arange(len(names)), k * _HASHED + np.array([place[n] for n in names], int)] = 1
    size = np.array([-1 if n is None else max(0, n) for n in n_chars], float)
    out[:, -3], out[:, -2], out[:, -1] = np.log1p(np.maximum(size, 0)) / 10, size < 0, size < 200
    return out


def margin(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


@dataclass
class QualityModel:
    means: list[np.ndarray]
    spreads: list[np.ndarray]
    weights: list[np.ndarray]
    blend: np.ndarray
    #: Whether there were labels of both kinds to learn from.
    taught: bool = True

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        margins = [margin((x - m) / s, w) for x, m, s, w in zip(views, self.means, self.spreads, self.weights)]
        return sigmoid(np.clip(np.column_stack(margins), -20, 20) @ self.blend[:-1] + self.blend[-1])


def lesson_sums(views: list[np.ndarray], weights: list[np.ndarray], teaches: list[tuple[bool, bool]]) -> list[np.ndarray]:
    """Per view, what the other view's sure answers on these rows teach it.

    ``teaches[k]`` says whether view k may teach label 0 and label 1.  Each result
    holds the curvature of the loss, then its slope; the last column adds up the
    features, so its last entry counts the rows.
    """
    margins = [margin(x, w) for x, w in zip(views, weights)]
    out = []
    for k, x in enumerate(views):
        answer = sigmoid(margins[1 - k])
        good, bad = (answer >= SURE) & teaches[1 - k][1], (answer <= 1 - SURE) & teaches[1 - k][0]
        sure = good | bad
        rows, p = np.column_stack([x[sure], np.ones(sure.sum())]), sigmoid(margins[k][sure])
        out.append(rows.T @ np.column_stack([rows * (p * (1 - p))[:, None], p - good[sure], np.ones(len(rows))]))
    return out


def co_train(views: list[np.ndarray], y: np.ndarray, teach: Callable[[list, list], list[np.ndarray]], rounds: int = ROUNDS) -> list[np.ndarray]:
    """Weights of both views and of their blend; every fourth labelled row is set aside to judge and calibrate them.

    ``views`` hold the standardised features of the labelled rows.  ``teach`` gives the
    ``lesson_sums`` of all unlabelled documents for the weights and permissions it gets.
    """
    judge = np.arange(len(y)) % 4 == 3
    train = ~judge
    if len(np.unique(y[judge])) < 2 or len(np.unique(y[train])) < 2:
        judge = train = np.ones(len(y), bool)
    weights = [logistic(x[train], y[train]) for x in views]
    for _ in range(rounds):
        teaches = []
        for x, w in zip(views, weights):
            p = sigmoid(margin(x[judge], w))
            teaches.append(tuple(held.sum() >= 5 and (y[judge][held] == label).mean() >= RIGHT for label, held in ((0, p <= 1 - SURE), (1, p >= SURE))))
        if not any(map(any, teaches)):
            break
        lessons = teach(weights, teaches)
        for k, (x, sums) in enumerate(zip(views, lessons)):
            share = TRUST * train.sum() / max(1.0, sums[-1, -1])
            weights[k] = logistic(x[train], y[train], more=Bowl(weights[k], share * sums[:, -2], share * sums[:, :-2]))
    margins = np.clip(np.column_stack([margin(x, w) for x, w in zip(views, weights)])[judge], -20, 20)
    blend = logistic(margins, y[judge], ridge=0.1)
    if (blend[:-1] < 0).any():  # a view that speaks against its own labels has learned nothing
        blend = logistic(margins * (blend[:-1] > 0), y[judge], ridge=0.1)
    return [*weights, blend]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        content = text_features(batch.column(1))
        lists = pa.ListArray.from_arrays(np.arange(len(content) + 1, dtype=np.int32) * content.shape[1], content.astype(np.float32).ravel())
        yield pa.RecordBatch.from_arrays([batch.column(0), lists, *batch.columns[2:]], names=["id", "content", *batch.schema.names[2:]])


def described(docs: DataFrame, *more: str) -> DataFrame:
    """``id``, the ``content`` features of the text, and the metadata columns; texts are left behind."""
    rows = docs.select(F.col("doc_id").alias("id"), "text", *(F.col(c).alias(f"__{c}") for c in _METADATA), *more)
    kinds = [f for f in rows.schema if f.name not in ("id", "text")]
    return rows.mapInArrow(_describe, T.StructType([rows.schema["id"], T.StructField("content", T.ArrayType(T.FloatType())), *kinds]))


def _matrices(batch: pa.RecordBatch) -> list[np.ndarray]:
    content = batch.column("content").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1).astype(float)
    return [content, metadata_features(*(batch.column(f"__{c}").to_pylist() for c in _METADATA))]


def _summed(features: DataFrame, sums_of: Callable[[list[np.ndarray]], list[np.ndarray]]) -> list[np.ndarray] | None:
    """Add up small matrices that ``sums_of`` makes of every batch of documents; None without documents.

    Each task sends its sums row by row, so they are added on the executors too.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in _slices(batches):
            sums = sums_of(_matrices(batch))
            total = sums if total is None else [a + b for a, b in zip(total, sums)]
        if total is not None:
            rows = [(k, i, row.tolist()) for k, m in enumerate(total) for i, row in enumerate(m)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["view", "row", "sums"])

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        total = np.sum(rows.column("sums").to_pylist(), axis=0)
        return pa.table({"view": [key[0].as_py()], "row": [key[1].as_py()], "sums": [total.tolist()]})

    kind = "view long, row long, sums array<double>"
    found = sorted(features.mapInArrow(task, kind).groupBy("view", "row").applyInArrow(add, kind).collect())
    return [np.array([r.sums for r in found if r.view == k]) for k in (0, 1)] if found else None


def _spread(views: list[np.ndarray]) -> list[np.ndarray]:
    return [np.stack([np.full(x.shape[1], float(len(x))), x.sum(axis=0), (x * x).sum(axis=0)]) for x in views]


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality") -> QualityModel:
    """Learn from a bounded sample of labelled documents and from all unlabelled ones."""
    known = described(labelled_sample(docs, labels, label_col, FIT_DOCUMENTS), "__label").toArrow().sort_by("id").combine_chunks()
    y = np.array(known["__label"].to_pylist(), np.int64)
    if len(np.unique(y)) < 2:
        level = (y.sum() + 0.5) / (len(y) + 1)
        nothing = [np.zeros(x.shape[1]) for x in (text_features(pa.array([""])), metadata_features([None], [None], [None]))]
        return QualityModel(nothing, [m + 1 for m in nothing], [np.zeros(m.size + 1) for m in nothing], np.array([0.0, 0.0, np.log(level / (1 - level))]), False)
    views = _matrices(known.to_batches()[0])
    judged = labels.where(F.col(label_col).isNotNull()).select(F.col("doc_id").alias("id"))
    others = stored(described(docs).join(judged, "id", "left_anti"), "quality-features")
    total = [a + b for a, b in zip(_spread(views), _summed(others, _spread) or [0, 0])]
    means = [t[1] / t[0] for t in total]
    spreads = [np.maximum(np.sqrt(np.maximum(t[2] / t[0] - m * m, 0)), 0.02) for t, m in zip(total, means)]

    def standard(views: list[np.ndarray]) -> list[np.ndarray]:
        return [(x - m) / s for x, m, s in zip(views, means, spreads)]

    def teach(weights: list[np.ndarray], teaches: list[tuple[bool, bool]]) -> list[np.ndarray]:
        found = _summed(others, lambda rows: lesson_sums(standard(rows), weights, teaches))
        return found or [np.zeros((w.size, w.size + 2)) for w in weights]

    *weights, blend = co_train(standard(views), y, teach)
    return QualityModel(means, spreads, weights, blend)


def _score(shared, name: str):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            *own, text, source, lang, size = batch.columns
            scores = shared.value.score([text_features(text), metadata_features(source.to_pylist(), lang.to_pylist(), size.to_pylist())])
            yield pa.RecordBatch.from_arrays([*own, pa.array(scores, pa.float64())], names=[*batch.schema.names[:len(own)], name])
    return task


def score_quality(docs: DataFrame, model: QualityModel, score_col: str = "score") -> DataFrame:
    """All columns of ``docs`` and the probability that the document is of good quality.

    Reads ``text``, ``source``, ``lang`` and ``n_chars``.  A null in any of them
    is a value of its own; null and empty texts share theirs.  One row per
    input row, repeated rows included.  An existing ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    own = docs.drop(score_col)
    read = own.select("*", *(F.col(c).alias(f"__read_{c}") for c in ("text", *_METADATA)))
    return read.mapInArrow(_score(shared, score_col), T.StructType([*own.schema.fields, T.StructField(score_col, T.DoubleType())]))
