"""Token files: tokenised documents in independent zstandard frames, readable one by one.

A file holds, in this order,

* data frames: the token ids of some consecutive documents, little-endian
  unsigned integers, each frame compressed on its own with its content checksum;
* a skippable frame with the document index: ``TOKD``, the id width in bytes, the
  number of documents, their identifiers, the end position of each document's ids
  and the frame of each document;
* a trailing seek table in the public "seekable" zstandard layout: per frame its
  compressed size, its content size and a checksum of its content.

Any zstandard tool decompresses the whole file to the plain ids.  A reader that
wants some documents reads the tail, then only the frames that hold them.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmetrics.llm import words as W
from newsmetrics.llm.common import stored

FRAME_BYTES = 256 << 10
#: Distinct pieces of text whose ids a task remembers.
REMEMBERED = 3_000_000

_SKIP_INDEX, _SKIP_SEEK, _SEEK_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ASCII_LETTERS = np.isin(np.arange(256) | 32, np.arange(97, 123)) & (np.arange(256) < 128)
_PRINTED = (np.arange(256) > 32) & (np.arange(256) < 127)
_MARKS = np.isin(np.arange(256), list(b".,;:!?#$%&*|"))


def piece_starts(data: np.ndarray, offsets: np.ndarray, added: Iterable[bytes] = ()) -> np.ndarray:
    """Where texts can be cut without changing the tokens of a byte-level BPE tokenizer.

    Its tokens never reach from other text into the white space after it, nor
    from a letter into a mark; a line break between text and a letter is a
    token of its own.  Letters here are ASCII and Latin-1 ones; wherever other
    characters are involved, the text is not cut.  Neither are the ``added``
    tokens, which the tokenizer looks for in the text before anything else.
    """
    before, earlier = np.zeros_like(data), np.zeros_like(data)
    before[1:], earlier[2:] = data[:-1], data[:-2]
    latin = (earlier == 0xC3) & (before >= 0x80)
    letter = _ASCII_LETTERS[before] | latin & (before != 0x97) & (before != 0xB7)
    text = _PRINTED[before] | latin
    cut = _SPACES[data] & text | _MARKS[data] & letter
    cut[1:] |= (before[1:] == 10) & text[:-1] & _ASCII_LETTERS[data[1:]]
    raw = data.tobytes()
    for token in added:
        at = raw.find(token)
        while at >= 0:
            cut[at + 1:at + len(token)] = False
            at = raw.find(token, at + 1)
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, remembering the pieces it has met.

    Pieces are known by a 64-bit hash; their ids stand one after another in ``ids``.
    """

    def __init__(self, tokenizer_path: str, width: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = f"<u{width}"
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, self.kind)

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where each text and each piece of it starts."""
        return piece_starts(data, offsets, self.added)

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, without added tokens; a null text has none."""
        for _, data, offsets in W.raw_blocks(texts):
            starts = self.cuts(data, offsets)
            ends = np.append(starts[1:], len(data))
            hashes = W.range_hashes(data, starts, ends)
            at = self._find(hashes, data, starts, ends)
            counts = self.counts[at]
            sums = np.concatenate([[0], np.cumsum(counts)])
            where = np.repeat(self.places[at] - sums[:-1], counts) + np.arange(sums[-1])
            ids = self.ids[where]
            bounds = sums[np.searchsorted(starts, offsets)]
            yield from (ids[a:b] for a, b in zip(bounds[:-1], bounds[1:]))

    def _find(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        if known.all():
            return at
        if len(self.hashes) > REMEMBERED:
            self._forget()
            known[:] = False
        missing = np.flatnonzero(~known)
        new, first = np.unique(hashes[missing], return_index=True)
        pieces = [data[starts[i]:ends[i]].tobytes().decode() for i in missing[first]]
        found = self.encode_pieces(pieces)
        counts = np.array([len(x) for x in found], np.int64)
        place = np.insert if len(self.hashes) else lambda _, __, values: values
        to = np.searchsorted(self.hashes, new)
        self.places = place(self.places, to, len(self.ids) + np.cumsum(counts) - counts)
        self.counts, self.hashes = place(self.counts, to, counts), place(self.hashes, to, new)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), self.kind, counts.sum())])
        return np.searchsorted(self.hashes, hashes)


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str, width: int) -> TextEncoder:
    """The encoder of this Python worker, which later tasks find with its pieces."""
    return TextEncoder(tokenizer_path, width)


def id_width(tokenizer_path: str) -> int:
    """Bytes needed for one id of the tokenizer's vocabulary."""
    from tokenizers import Tokenizer

    return 2 if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else 4


def write_file(out, documents: Iterable[tuple[int | None, bytes]], width: int) -> tuple[int, int]:
    """Write (identifier, packed ids) pairs to a binary stream; return (documents, ids)."""
    packer = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True)
    table, ids, ends, frames, held, size, total = [], [], [], [], [], 0, 0

    def flush() -> None:
        plain = b"".join(held)
        packed = packer.compress(plain)
        out.write(packed)
        table.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        held.clear()

    for row, tokens in documents:
        held.append(tokens)
        size += len(tokens)
        total += len(tokens) // width
        ids.append(-1 << 63 if row is None else row)
        ends.append(total)
        frames.append(len(table))
        if size >= FRAME_BYTES:
            flush()
            size = 0
    if held:
        flush()
    index = b"TOKD" + struct.pack("<II", width, len(ids)) + np.array([*ids, *ends, *frames], "<i8").tobytes()
    out.write(struct.pack("<II", _SKIP_INDEX, len(index)) + index)
    entries = b"".join(struct.pack("<III", *x) for x in [*table, (len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)])
    out.write(struct.pack("<II", _SKIP_SEEK, len(entries) + 9) + entries + struct.pack("<IBI", len(table) + 1, 0x80, _SEEK_MAGIC))
    return len(ids), total


class TokenFile:
    """Random access to the documents of one token file."""

    def __init__(self, stream, size: int) -> None:
        self.stream = stream
        count, flags, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != _SEEK_MAGIC or flags != 0x80:
            raise ValueError("not a token file: no seek table at its end")
        raw = self._read(size - 9 - 12 * count, 12 * count)
        self.table = list(struct.iter_unpack("<III", raw))
        self.offsets = np.concatenate([[0], np.cumsum([x[0] for x in self.table])]).tolist()
        index = self._read(self.offsets[-2] + 8, self.table[-1][0] - 8)
        if index[:4] != b"TOKD":
            raise ValueError("not a token file: no document index")
        self.width, n = struct.unpack("<II", index[4:12])
        self.ids, self.ends, self.frames = np.frombuffer(index[12:], "<i8").reshape(3, n)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64) if n else self.ends
        self.opened: tuple[int, bytes] = (-1, b"")

    def _read(self, at: int, size: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(size)

    def frame(self, k: int) -> bytes:
        """The content of frame k, checked against the seek table."""
        if self.opened[0] != k:
            plain = zstandard.ZstdDecompressor().decompress(self._read(self.offsets[k], self.table[k][0]))
            if len(plain) != self.table[k][1] or xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.table[k][2]:
                raise ValueError(f"frame {k} does not match its checksum")
            self.opened = (k, plain)
        return self.opened[1]

    def tokens(self, i: int) -> np.ndarray:
        """The ids of the i-th document; only its frame is decompressed."""
        k = int(self.frames[i])
        first = self.starts[np.searchsorted(self.frames, k)]
        a, b = ((self.starts[i] - first) * self.width, (self.ends[i] - first) * self.width)
        return np.frombuffer(self.frame(k)[a:b], f"<u{self.width}")


def _place(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{os.path.abspath(path)}")


def _writer(folder: str, tokenizer_path: str, width: int, end_id: int):
    end = end_id.to_bytes(width, "little")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_path, width), TaskContext.get().partitionId()
        rows = ((row, ids.tobytes() + end) for batch in batches
                for row, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))))
        first = next(rows, None)
        if first is None:
            return
        files, root = _place(folder)
        # Each attempt of a task has its own file; only the list of finished tasks names files.
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tok.zst"
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            found, total = write_file(out, (x for y in ((first,), rows) for x in y), width)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([f"{folder}/{name}"]), pa.array([found], pa.int64()), pa.array([total], pa.int64())],
                                         names=["part", "path", "documents", "tokens"])
    return task


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", by_id: bool = True) -> DataFrame:
    """Encode every whole text and write token files to ``folder`` in ascending identifier order.

    With ``by_id`` false the documents keep their order instead, such as that of
    a shuffled mix; every input partition becomes a file.  ``folder`` must be reachable from every executor.  ``end_id`` follows each
    document.  A null text counts as empty; null identifiers come first; rows
    that repeat an identifier are all written.  Other columns are not read.
    Returns one row per file: ``part`` (its place in the order), ``path``,
    ``documents``, ``tokens`` and ``start`` (ids in all files before it).  An
    empty table gives no file and no row.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("content"))
    files, root = _place(folder)
    files.create_dir(root, recursive=True)
    placed = rows
    if by_id:
        placed = rows.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first(), "content")
    written = stored(placed.mapInArrow(_writer(folder, tokenizer_path, id_width(tokenizer_path), end_id),
                                       "part long, path string, documents long, tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0).cast("long")))


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            files, root = _place(path)
            with files.open_input_file(root) as stream:
                held = TokenFile(stream, stream.size())
                sums = [zlib.crc32(held.tokens(i).astype("<u4").tobytes()) for i in range(len(held.ids))]
            ids = pa.array(held.ids.astype(np.int64), mask=held.ids == -1 << 63)
            yield pa.RecordBatch.from_arrays([ids, pa.array(held.starts + start, pa.int64()), pa.array(held.ends - held.starts, pa.int64()), pa.array(sums, pa.int64())], names=names)


def read_digests(files: DataFrame) -> DataFrame:
    """Read token files back: per document its place, length and the CRC-32 of its ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (over the ids as little-endian unsigned 32-bit integers).
    """
    # With a number given, Spark does not merge the small rows into one task.
    return files.select("path", "start").repartition(max(1, files.count())).mapInArrow(
        _reader, "doc_id long, start long, n_tokens long, ids_crc32 long")
