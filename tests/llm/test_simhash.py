"""SimHash groups against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from newsmetrics.llm import simhash
from tests.llm.test_operators import ODD, corpus, prose


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def test_groups_and_fingerprints(spark):
    rng = random.Random(5)
    texts = [*ODD, "two words", "two  WORDS"]
    for _ in range(25):
        words = prose(rng, 150).split()
        for _ in range(rng.randrange(1, 8)):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    prints = [plain_fingerprint(t) for t in texts]
    roots = plain_groups(prints)
    assert len(set(roots)) < len(set(prints))
    got = {r.doc_id: r for r in simhash.similar_fingerprints(corpus(spark, texts)).collect()}
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{p:016x}", roots[i]) for i, p in enumerate(prints)}


def test_rows_without_identifier_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (None, "other words are here now"), (4, "a b c d"), (4, "x")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.similar_fingerprints(rows).collect()), key=str)
    assert got == [(4, 4), (4, 4), (None, 4), (None, None)]
    assert simhash.similar_fingerprints(rows.limit(0)).collect() == []


def test_long_texts_are_cut_between_words(monkeypatch):
    text = prose(random.Random(3), 900).encode()
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "CHUNK", 7)
    assert simhash.fingerprint(text) == whole == plain_fingerprint(text.decode())


def test_trees_find_every_near_pair():
    rng = np.random.default_rng(1)
    prints = np.unique(rng.integers(0, 1 << 11, 900).astype(np.uint64) * np.uint64(0x10001))
    shards = np.sort(rng.integers(0, 3, len(prints)))
    found = set()
    for a, b in simhash.Forest(prints, shards).within(np.arange(len(prints)), 2):
        found |= set(zip(a.tolist(), b.tolist()))
    assert found == {(i, j) for i in range(len(prints)) for j in range(len(prints))
                     if i != j and shards[i] == shards[j] and (int(prints[i]) ^ int(prints[j])).bit_count() <= 2}


def test_large_shards_are_dealt_out_again(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE_SHARD", 20)
    rng = random.Random(8)
    prints = list({rng.choice([0, 1 << 63, 0xABCD << 40]) ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) for _ in range(400)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    root = {p: p for p in signed}
    for a, b in links:
        assert ((a ^ b) & (1 << 64) - 1) and a in root and b in root
        old, new = root[a], root[b]
        root = {k: new if r == old else r for k, r in root.items()}
    plain = plain_groups(prints)
    assert len({(root[s], p) for s, p in zip(signed, plain)}) == len(set(plain)) == len(set(root.values()))
