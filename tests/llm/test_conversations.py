"""Conversation repair against an exhaustive search.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from newsmetrics.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, number string, content int"


def in_order(turns):
    turns = [(n, " " if r is None else r, " " if t is None else t) for n, r, t in turns]
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))


def plain_repair(turns):
    """Repair of (number, role, text) turns by keeping every least way to every state."""
    turns = in_order(turns)
    counts, rows = {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for k, (_, role, text) in enumerate(turns):
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = ("blank" if not visible else "duplicate" if any(t[1:] == (role, text) for t in turns[:k])
                 else "truncated" if visible[-1] not in ".!?" else None)
        if fault:
            counts[fault] += 1
        rows.append((role, text, fault))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))

    def fits(initials):
        return re.fullmatch(r"(s?(ua)*u?|s)?", initials) is not None

    def inserted(ways):
        for way in sorted(ways.values()):
            cost, audit, roles, lines = way
            for _ in range(2):
                role = "assistant" if roles[-1:] == "u" else "user"
                cost, audit, roles, lines = cost + 3, audit + "I", roles + role[0], (*lines, f"{role}:")
                keep(ways, (cost, audit, roles, lines))
        return ways

    def keep(ways, way):
        state = (way[2] == "", way[2][-1:])
        if fits(way[2]) and (state not in ways or way < ways[state]):
            ways[state] = way

    ways = inserted({(True, ""): (0, "", "", ())})
    for role, text, fault in rows:
        after = {}
        for cost, audit, roles, lines in ways.values():
            keep(after, (cost + 4, audit + "D", roles, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                keep(after, (cost + more, audit + "K", roles + (role[:1] or "?"), (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    keep(after, (cost + more + 3, audit + "R", roles + new[0], (*lines, f"{new}:{text}")))
        ways = inserted(after)
    cost, audit, _, lines = min(w for w in ways.values() if re.fullmatch(r"(s?(ua)+)?", w[2]))
    known = [n for n, *_ in turns if n is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def some_turns(rng, n):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why", "Why?", "", " \n", None, "Cut off here", "É.\n"]
    return [(rng.choice([None, k, k, k, k + 1]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"Turn {rng.random()}.") for k in range(n)]


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(6)
    plain = {i: some_turns(rng, rng.randrange(1, 9)) for i in range(300)}
    plain[300] = [(k, "user" if k % 2 == 0 else "assistant", f"Word {k}.") for k in range(400)]
    plain[None] = some_turns(rng, 4)
    rows = [(i, *turn, "other", 1) for i, turns in plain.items() for turn in turns]
    rng.shuffle(rows)
    got = {r[0]: tuple(r)[1:] for r in C.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: plain_repair(turns) for i, turns in plain.items()}


def test_segments_give_the_same_repair(monkeypatch):
    rng = random.Random(7)
    for size in (1, 3, 7):
        monkeypatch.setattr(C, "SEGMENT", size)
        for _ in range(60):
            turns = some_turns(rng, 20)
            repair = C.Repair()
            for turn in in_order(turns):
                repair.add(*turn)
            assert repair.finish() == plain_repair(turns)


def test_texts_are_let_go_once_final():
    repair = C.Repair()
    for k in range(5 * C.SEGMENT):
        repair.add(k, ("user", "assistant")[k % 2], f"Word {k}.")
        assert len(repair.texts) <= C.SEGMENT + 3
    assert repair.finish()[-3:-1] == (0, "K" * 5 * C.SEGMENT)


def test_empty_table(spark):
    assert C.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
