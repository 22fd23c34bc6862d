"""Repair the structure of conversations with the cheapest edits.

A repaired conversation has an optional system turn and then pairs of a user and
an assistant turn, or no turn at all.  Its turns are kept (K), given another role
(R), deleted (D), or inserted (I).  The edits form a lattice: a node is a number
of turns read and what may follow, an edge is an edit with its cost.  Dijkstra
searches run from both ends and meet in the middle; of all equally cheap ways
the one with the least string of edits wins, so results never depend on chance.

A long conversation is searched in segments of bounded length.  Once all ways
through the later segments share their beginning, its texts are final and let go.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What may follow: a first turn, the first user turn, an answer, or the next user turn or nothing.
START, OPENED, ASKED, ANSWERED = range(4)
STATES = (START, OPENED, ASKED, ANSWERED)
INSERT, RELABEL, DELETE, CUT_OFF = 3, 3, 4, 3
#: Turns that one search covers.
SEGMENT = 1_000

_SPACES = " \t\n\r\x0b\x0c"
_FAULTS = ("blank", "duplicate", "truncated")

Turn = tuple[str, str | None]  # initial of its role, fault


def follows(state: int, initial: str) -> int | None:
    """The state after a turn whose role starts with ``initial``, or None if it may not come now."""
    if state == ASKED:
        return ANSWERED if initial == "a" else None
    return ASKED if initial == "u" else OPENED if initial == "s" and state == START else None


def _expected(state: int) -> int:
    return ANSWERED if state == ASKED else ASKED


def _edits(turn: Turn, state: int) -> Iterator[tuple[int, str, int]]:
    """(cost, edit, next state) of every way to read one turn."""
    initial, fault = turn
    yield DELETE, "D", state
    if fault in ("blank", "duplicate"):
        return
    extra = CUT_OFF if fault == "truncated" else 0
    kept = follows(state, initial)
    if kept is not None:
        yield extra, "K", kept
    yield RELABEL + extra, "R", _expected(state)


def cheapest_edits(turns: list[Turn], source: int, targets: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way from ``source`` through all turns to one of ``targets``.

    Labels are compared by cost, then by how far they have come, then by their
    edits.  Edits that cost nothing always read a turn, so a node's least label
    is known when it leaves the heap, from either end.
    """
    n = len(turns)
    ahead: list[dict] = [{s: [] for s in STATES} for _ in range(n + 1)]
    back: list[dict] = [{s: [] for s in STATES} for _ in range(n + 1)]
    for i in range(n + 1):
        for state in STATES:
            steps = [(INSERT, "I", i, _expected(state))]
            if i < n:
                steps += [(cost, edit, i + 1, after) for cost, edit, after in _edits(turns[i], state)]
            ahead[i][state] = steps
            for cost, edit, to, after in steps:
                back[to][after].append((cost, edit, i, state))

    done: tuple[dict, dict] = ({}, {})
    heaps = ([(0, 0, "", source)], [(0, -n, "", t) for t in targets])
    best = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        cost, at, edits, state = heapq.heappop(heaps[side])
        node = (abs(at), state)
        if node in done[side]:
            continue
        done[side][node] = (cost, edits)
        if node in done[1 - side]:
            total = cost + done[1 - side][node][0]
            best = total if best is None else min(best, total)
        for more, edit, to, after in (back if side else ahead)[node[0]][state]:
            if (to, after) in done[side]:
                continue
            if (to, after) in done[1 - side]:
                total = cost + more + done[1 - side][to, after][0]
                best = total if best is None else min(best, total)
            joined = edit + edits if side else edits + edit
            heapq.heappush(heaps[side], (cost + more, -to if side else to, joined, after))
    if best is None:
        return None

    crossings = [(best, done[0][node][1] + label[1]) for node, label in done[1].items()
                 if node in done[0] and done[0][node][0] + label[0] == best]
    for (i, state), (cost, edits) in done[0].items():
        crossings += [(best, edits + edit + done[1][to, after][1]) for more, edit, to, after in ahead[i][state]
                      if (to, after) in done[1] and cost + more + done[1][to, after][0] == best]
    return min(crossings)


class Repair:
    """Collects the turns of one conversation in order and repairs them."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys((*_FAULTS, "illegal"), 0)
        self.seen: set[bytes] = set()
        self.turns: list[Turn] = []
        self.numbers: list = [None, None, 0]
        self.last_initial: str | None = None
        # Ways through the segments so far: end state -> (cost, edits not final yet).
        self.ways: dict[int, tuple[int, str]] = {START: (0, "")}
        self.texts: list[tuple[str, str]] = []
        self.final: list[str] = []
        self.state, self.digest, self.lines = START, hashlib.sha256(), 0

    def add(self, number: int | None, role: str, text: str) -> None:
        if number is not None and number != self.numbers[1]:
            first = number if self.numbers[0] is None else self.numbers[0]
            self.numbers = [first, number, self.numbers[2] + 1]
        key = xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}".encode())
        last = text.rstrip(_SPACES)[-1:]
        fault = ("blank" if not last else "duplicate" if key in self.seen else
                 "truncated" if last not in ".!?" else None)
        self.seen.add(key)
        if fault:
            self.counts[fault] += 1
        if self.last_initial is not None and self.last_initial + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last_initial = role[:1]
        if len(self.turns) == SEGMENT:
            self._close([(state,) for state in STATES])
        self.turns.append((role[:1], fault))
        self.texts.append((role, text if fault in (None, "truncated") else ""))

    def _close(self, ends: list[tuple[int, ...]]) -> None:
        """Search the current segment up to each of ``ends`` and write out what all ways agree on."""
        found: dict[int, tuple[int, str]] = {}
        for end in ends:
            ways = [(cost + more[0], edits + more[1]) for start, (cost, edits) in self.ways.items()
                    if (more := cheapest_edits(self.turns, start, end))]
            if ways:
                found[end[0]] = min(ways)
        if ANSWERED in found:
            # From there one more edit stands in for being in any other state, so much dearer ways cannot win.
            found = {end: way for end, way in found.items() if way[0] <= found[ANSWERED][0] + DELETE}
        self.turns = []
        labels = [edits for _, edits in found.values()]
        low, high = min(labels), max(labels)
        shared = next((k for k, (x, y) in enumerate(zip(low, high)) if x != y), min(len(low), len(high)))
        self._write(low[:shared])
        self.ways = {end: (cost, edits[shared:]) for end, (cost, edits) in found.items()}

    def _write(self, edits: str) -> None:
        self.final.append(edits)
        texts = iter(self.texts)
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(texts)
            if edit == "D":
                continue
            if edit == "K":
                self.state = follows(self.state, role[:1])
            else:
                self.state = _expected(self.state)
                role = "user" if self.state == ASKED else "assistant"
            self.digest.update(f"{'\n' if self.lines else ''}{role}:{text}".encode())
            self.lines += 1
        self.texts = list(texts)

    def finish(self) -> tuple:
        """gaps, faults, illegal neighbours, cost, edits and digest of the repaired turns."""
        self._close([(START, ANSWERED)])
        cost, edits = min(self.ways.values())
        self._write(edits)
        first, last, different = self.numbers
        gaps = 0 if first is None else last - first + 1 - different
        return gaps, *self.counts.values(), cost, "".join(self.final), self.digest.hexdigest()


_NAMES = ("conv_id", "gaps", *_FAULTS, "illegal", "cost", "audit", "repaired_sha256")
_KINDS = (pa.int64(),) * 7 + (pa.string(),) * 2


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair each conversation; its turns arrive in order, one conversation after another."""
    def finished() -> Iterator[tuple]:
        current, repair = None, None
        for batch in batches:
            for row, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if repair is None or row != current:
                    if repair:
                        yield current, *repair.finish()
                    current, repair = row, Repair()
                repair.add(*turn)
        if repair:
            yield current, *repair.finish()

    rows = finished()
    while some := list(islice(rows, 1_000)):
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in some], kind) for k, kind in enumerate(_KINDS)], names=list(_NAMES))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation.

    Turns are ordered by number (nulls first), then by role and text; a null role
    or text counts as one space.  A turn's first fault counts: *blank* (only white space), *duplicate* (role
    and text as an earlier turn's), *truncated* (its last visible character is
    none of ``.!?``).  Blank and duplicate turns must go; a truncated one costs
    extra where it stays.

    Returns per conversation: ``conv_id``, ``gaps`` (missing numbers between the
    least and the greatest), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours whose roles may not follow each other), ``cost``, ``audit``
    (the edits in order) and ``repaired_sha256`` (of the repaired turns as lines
    ``role:text``).  Rows with a null identifier form one conversation.  Other
    columns are not read.  An empty table gives none.
    """
    rows = turns.select(F.col(id_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("number"),
                        *[F.coalesce(c, F.lit(" ")).alias(name) for c, name in ((role_col, "role"), (text_col, "content"))])
    ordered = rows.repartition("conv").sortWithinPartitions("conv", F.col("number").asc_nulls_first(), "role", "content")
    kinds = ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in zip(_NAMES, _KINDS))
    return ordered.mapInArrow(_repair, kinds).withColumnRenamed("conv_id", id_col)
