"""Corpus operators against brute-force versions, round trips and held-out labels.

All texts, insults and licence lines in this file are made up for the tests.
"""

from __future__ import annotations

import io
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsmetrics.llm import (backoff_lm, decontaminate, exact_duplicates, language, licenses, mixing, near_duplicates,
                             quality, token_files, toxicity)
from newsmetrics.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, content string"
ODD = [None, "", "   \n", "one", "One", "ÉTÉ été", "x" * 200_000, "a b c " * 30_000]


def corpus(spark, texts, first=0):
    """Documents with clashing extra columns and nulls in every other one."""
    rows = [(first + i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, None, 7, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, n, words=("the", "river", "Stone", "walks", "under", "old", "light", "and", "paper", "sings")):
    return " ".join(rng.choice(words) + (rng.choice("abcdefgh") if rng.random() < 0.5 else "") for _ in range(n))


def lower(text):
    return (text or "").encode().lower()


def test_exact_duplicates(spark):
    texts = [*ODD, *ODD, "same", "SAME", "same ", "Éa", "éa"] + ["hot"] * 300
    got = {r.doc_id: r for r in exact_duplicates.exact_duplicates(corpus(spark, texts), keep="largest").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        group = [k for k, other in enumerate(texts) if lower(other) == lower(text)]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(group), len(group), i == max(group))


def test_trie_finds_prefixes_and_splits():
    rng, trie, plain = random.Random(2), exact_duplicates.PatriciaOwners(), {}
    for i in range(3000):
        text = bytes(rng.choice(b"ab") for _ in range(rng.randrange(9)))
        trie.insert(text, i)
        plain.setdefault(text, []).append(i)
    assert {t: (o, n) for t, o, n in trie.items()} == {t: (min(v), len(v)) for t, v in plain.items()}


def test_near_duplicates(spark):
    rng = random.Random(4)
    texts = list(ODD)
    for _ in range(12):
        words = prose(rng, 80).split()
        for _ in range(rng.randrange(1, 12)):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + min(3, len(w))]) for i in range(max(1, len(w) - 2))} if w else set() for w in (lower(t).split() for t in texts)]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = near_duplicates.near_duplicates(corpus(spark, texts), shingle_words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_family_blocks_find_links_across_blocks():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[:190 + i], rng.integers(0, 1 << 62, 3, dtype=np.uint64)])) for i in range(6)]
    signs = np.array([((near_duplicates.min_hashes(s) * np.uint32(2654435769)) >> np.uint32(24)).astype(np.uint8) for s in sets])
    links = near_duplicates.confirmed_links(sets, signs, np.array([0, 0, 0, 1, 1, 1]), 80)
    assert links and all((a < 3) != (b < 3) for a, b in links)


@pytest.mark.parametrize("block_text", [1 << 20, 150])
def test_decontamination(spark, block_text):
    rng = random.Random(6)
    items = [("q1", prose(rng, 30)), ("q2", prose(rng, 14)), ("short", "Unusual, tiny phrase"), ("none", None), ("empty", " ..."), ("q1", None)]
    texts = [*ODD, f"{prose(rng, 40)} {items[0][1][:140]} {prose(rng, 5)}", items[1][1].upper(), "an unusual tiny-phrase here", prose(rng, 300)]
    found = decontaminate.find_contamination(corpus(spark, texts), spark.createDataFrame(items, "item_id string, text string"), block_text=block_text)
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t).decode())
    for r in found.collect():
        words, hit, names = split(texts[r.doc_id]), set(), set()
        for name, text in items:
            item = split(text)
            n = min(13, len(item))
            for window in {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else ():
                places = [i for i in range(len(words) - n + 1) if words[i] == window[0] and tuple(words[i:i + n]) == window]
                hit.update(k for i in places for k in range(i, i + n))
                names.update({name} if places else ())
        assert (r.n_words, {k for s in r.spans for k in range(s.first, s.last)}, set(r["items"])) == (len(words), hit, names)
    report = {r.doc_id: r for r in decontaminate.contamination_report(found).collect()}
    assert report[9].contaminated and not report[11].contaminated
    cut = {r.doc_id: r.text for r in decontaminate.remove_spans(found).collect()}
    assert cut[10] == "an  here" and cut[11] == texts[11]


def test_mixing_reaches_targets_and_repeats_itself(spark):
    rng = random.Random(8)
    docs = corpus(spark, [*ODD[:6], *(prose(rng, rng.randrange(1, 60)) for _ in range(600))])
    plan = mixing.mixing_plan(docs)
    rows = sorted(plan.collect())
    assert rows == sorted(mixing.mixing_plan(docs.repartition(7)).collect())
    names = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken, target = {}, {}, {}
    for r in rows:
        s = names[r.doc_id]
        sizes[s], taken[s], target[s] = sizes.get(s, 0) + r.size, taken.get(s, 0) + r.taken, r.target
        assert r.taken == r.size * r.copies <= 3 * r.size and len(r.shards) == r.copies and None not in r.shards
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) < 60 for s in sizes)
    mixed = mixing.mixed_documents(docs, plan)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_mixing_reaches_targets_despite_one_very_long_document(spark):
    rng = random.Random(12)
    rows = [(i, "w " * (60_000 if i < 9 else rng.randrange(80, 120)), f"s{i % 9}") for i in range(5400)]
    got = mixing.mixing_plan(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sources = got.selectExpr("doc_id % 9 AS source", "*").groupBy("source", "target")
    for r in sources.agg({"taken": "sum"}).join(got.selectExpr("doc_id % 9 AS source", "*").where("copies = 0").groupBy("source").agg({"size": "min"}), "source").collect():
        assert 0 <= r.target - r["sum(taken)"] < r["min(size)"]


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    path = f"{__import__('os').environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    plain = Tokenizer.from_file(path)
    encoder = token_files.TextEncoder(path, 2)
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b'", "'s", " ", "  ", "\n", "é", "9", "!", ",", "×", "　", "<|endoftext|>", "日本", "T"]) for _ in range(rng.randrange(14))) for _ in range(4000)]
    for text, ids in zip(texts, encoder.encode(pa.array(texts))):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
    docs = corpus(spark, [*ODD, *texts[:300]])
    files = token_files.write_tokens(docs, fresh_dir(spark, "tokens"), path)
    start = 0
    for r, text in zip(sorted(token_files.read_digests(files).collect()), [*ODD, *texts[:300]], strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_token_file_opens_single_frames_and_notices_damage():
    import zstandard

    out, docs = io.BytesIO(), [(i, np.full(50_000, i, "<u2").tobytes()) for i in range(9)]
    token_files.write_file(out, docs, 2)
    held = token_files.TokenFile(out, out.tell())
    assert held.tokens(7).tolist() == [7] * 50_000 and len(held.table) > 3
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(out.getvalue()), read_across_frames=True).read()
    assert plain == b"".join(t for _, t in docs)
    held.table[0] = (*held.table[0][:2], 1)
    with pytest.raises(ValueError):
        held.tokens(0)


def test_backoff_automaton(spark):
    """Scores against sums over a recursive definition, which is a distribution after every context."""
    rng = random.Random(9)
    learned = [*ODD, *(prose(rng, 40) for _ in range(60)), *(f"rare{i} word{i} pair{i}" for i in range(900))]
    texts = [*learned, "wholly unseen", "the unseen river walks", "rare800 word801 pair802"]
    counted = backoff_lm.count_ngrams(corpus(spark, texts), F.col("doc_id") < len(learned))
    weights = counted.weights
    tokens = [[*lower(t).split(), None] for t in texts]
    counts = Counter(tuple(t[i:i + n]) for t in tokens[:len(learned)] for n in (1, 2, 3) for i in range(len(t) - n + 1))
    words = [g[0] for g in counts if len(g) == 1]
    assert (weights.total, weights.distinct) == (sum(map(len, tokens[:len(learned)])), len(words))

    def probability(context, word):
        mass = weights.masses[len(context)]
        times = counts[context] if context else weights.total
        shorter = probability(context[1:], word) if context else 1 / (len(words) + 1)
        return (counts[*context, word] + mass * shorter) / (times + mass)

    for context in [(), *rng.sample([g for g in counts if len(g) < 3 and g[-1] is not None], 12), (b"never", b"the")]:
        assert sum(probability(context, w) for w in [*words, b"unseen"]) == pytest.approx(1)
    rows = {r.id: r for r in backoff_lm.score_texts(counted).collect()}
    assert len(rows) == len(texts)
    for i, r in rows.items():
        mine = tokens[i]
        base = sum(np.log10((counts[w,] + 0.1) / (weights.total + 0.1 * (len(words) + 1))) for w in mine)
        assert (r.n_tokens, r.n_known) == (len(mine), sum((w,) in counts for w in mine)) and r.base_score == pytest.approx(base)
        if len(mine) < 100:
            assert r.score == pytest.approx(sum(np.log10(probability(tuple(mine[max(0, k - 2):k]), w)) for k, w in enumerate(mine)))
    assert rows[len(ODD) + 60 + 800].score > rows[len(texts) - 1].score + 2


def test_backoff_automaton_of_an_empty_table_or_without_training(spark):
    none = corpus(spark, ["a b"]).limit(0)
    assert backoff_lm.score_texts(backoff_lm.count_ngrams(none, F.lit(True))).collect() == []
    (row,) = backoff_lm.score_texts(backoff_lm.count_ngrams(corpus(spark, ["a b"]), F.lit(False))).collect()
    assert (row.n_tokens, row.n_known) == (3, 0) and row.score == pytest.approx(0)


def test_licenses(spark):
    texts = [*ODD, "All rights-reserved. CC BY all rights reserved", licenses.TEMPLATES["mit"][-1].upper(), "licensed under the moon"]
    rows = {r.doc_id: r for r in licenses.license_report(licenses.scan_licenses(corpus(spark, texts))).collect()}
    assert (rows[8].n_base, rows[8].first_word, rows[8].last_word, rows[8].base_labels) == (3, 0, 5, "cc-by,reserved")
    assert (rows[9].labels, rows[9].score, rows[9].n_base) == ("mit", 1.0, 0)
    assert all((rows[i].labels, rows[i].score) == ("", 0.0) for i in (0, 1, 2, 3, 10))


def test_licences_are_named_by_substantial_parts_only(spark):
    whole = {label: texts[-1] for label, texts in licenses.TEMPLATES.items()}
    part = {label: " ".join(text.split()[-45:]) for label, text in whole.items() if label in ("mit", "isc", "zlib", "mpl-2.0", "apache-2.0")}
    named = [*whole.items(), *part.items(), ("mit", "This work is licensed under the MIT License"), ("gpl-2.0", "// SPDX-License-Identifier: GPL-2.0-only")]
    clean = ["under the terms of the lease", "Unless required by applicable law or agreed to in writing, the tenant pays.",
             "permission is hereby granted to enter the garden", "without express or implied warranty of any kind"]
    texts = [f"Preface of three words. {text} And the end." for text in [t for _, t in named] + clean]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in licenses.license_report(licenses.scan_licenses(docs, phrases={})).collect()}
    assert [rows[i].labels for i in range(len(texts))] == [label for label, _ in named] + [""] * len(clean)


def test_licence_texts_from_a_folder(spark, tmp_path):
    rng = random.Random(8)
    own = prose(rng, 300)
    (tmp_path / "house-rules.txt").write_text(own)
    docs = spark.createDataFrame([(1, " ".join(own.split()[100:140])), (2, prose(rng, 40))], "doc_id long, text string")
    found = licenses.scan_licenses(docs, templates=licenses.TEMPLATES | licenses.read_templates(spark, str(tmp_path)))
    assert {r.doc_id: r.labels for r in licenses.license_report(found).collect()} == {1: "house-rules", 2: ""}


def test_language(spark):
    words = {"en": ["the", "with", "house", "thing", "weather"], "de": ["der", "nicht", "haus", "schön", "wetter"]}
    rng = random.Random(5)
    rows = [(i, prose(rng, 30, words[lang]), lang) for i in range(60) for lang in [rng.choice(["en", "de"])]]
    docs = spark.createDataFrame([*rows, (98, None, "en"), (99, "123 !!", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify_language(docs, language.learn_profiles(docs.where("doc_id % 3 != 0"))).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert got[98].lang_pred == got[99].lang_pred == "und"


@pytest.fixture(scope="module")
def insult_model(spark):
    rng = random.Random(7)
    texts = [prose(rng, 60) + (f". You {rng.choice(['zonkhead', 'grimblewit'])}! " if i % 5 == 0 else ". ") + prose(rng, 30) for i in range(400)]
    docs = corpus(spark, [*texts, None, ""]).unionByName(corpus(spark, texts[:3]))
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (401, 0), (9999, 1)]
    return toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))


@pytest.mark.parametrize("hidden", ["such a zonkhead", "a zonk-head", "GRIMBLEWIT.", pytest.param("a zonkxhead", marks=pytest.mark.xfail(reason="a letter slipped into the middle still hides some words")), "z-o-n-k-h-e-a-d", "z o n k h e a d", "zonk...head",
                                    "zonnkhead", "zonkh3ad", "grimbblewit", "grim8lewit", "you g.r.i.m.b.l.e.w.i.t there"])
def test_toxicity_tolerates_gaps_and_inserted_letters(insult_model, hidden):
    assert insult_model.score(pa.array([f"The river walks. {hidden}"]))[0] > 0.5


def test_toxicity_leaves_clean_texts_alone(spark, insult_model):
    rng = random.Random(70)
    texts = [*ODD, *(prose(rng, 200) for _ in range(40)), "a b c d e f g h i j k l m n o p", "1 2 3 4 5"]
    scored = toxicity.score_toxicity(corpus(spark, texts).unionByName(corpus(spark, texts[:9])), insult_model).collect()
    assert len(scored) == len(texts) + 9 and max(r.score for r in scored) < 0.5


def test_toxicity_without_both_labels(spark):
    docs, labels = corpus(spark, ["fine", "words"]), "doc_id long, toxic int"
    for rows in ([], [(0, 0), (1, 0)], [(0, 1)]):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(rows, labels))
        assert len({r.score for r in toxicity.score_toxicity(docs, model).collect()}) == 1


def test_mixing_with_a_source_without_words(spark):
    docs = spark.createDataFrame([*((i, "some words here", "a") for i in range(50)), (50, "", "b"), (51, None, "b")], "doc_id long, text string, source string")
    plan = {r.doc_id: r for r in mixing.mixing_plan(docs).collect()}
    assert len(plan) == 52 and (plan[50].taken, plan[50].target, plan[51].source_size) == (0, 0, 0)
    assert sum(r.taken for r in plan.values()) == 150


def test_token_files_keep_the_order_of_a_mix(spark):
    docs = spark.createDataFrame([(i, f"word {i}") for i in (5, 3, 9, 3, 1)], "doc_id long, text string").coalesce(1)
    files = token_files.write_tokens(docs, fresh_dir(spark, "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), by_id=False)
    assert [r.doc_id for r in token_files.read_digests(files).orderBy("start").collect()] == [5, 3, 9, 3, 1]


def test_quality_views_learn_and_accept_nulls(spark):
    rng = random.Random(1)
    texts = [prose(rng, 60) if i % 3 else "### $$$ " + prose(rng, 20).upper().replace(" ", "!! ") for i in range(300)]
    docs = corpus(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)] + [(None, 1), (9999, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    assert scored.columns == [*docs.columns, "score"]
    assert all((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored.where("doc_id < 300").collect())


def test_quality_lessons_add_up_over_blocks_of_documents():
    rng = np.random.default_rng(4)
    views, weights = [rng.normal(size=(500, 6)), rng.normal(size=(500, 3))], [rng.normal(size=7) * 3, rng.normal(size=4) * 3]
    teaches = [(True, True), (False, True)]
    whole = quality.lesson_sums(views, weights, teaches)
    parts = [quality.lesson_sums([x[a:b] for x in views], weights, teaches) for a, b in ((0, 1), (1, 300), (300, 500))]
    assert all(np.allclose(whole[k], sum(p[k] for p in parts)) for k in (0, 1))
    answers = 1 / (1 + np.exp(-(views[1] @ weights[1][:-1] + weights[1][-1])))
    assert whole[0][-1, -1] == (answers >= quality.SURE).sum() > 0


def test_empty_tables(spark):
    docs = corpus(spark, ["x"]).where("doc_id < 0")
    bench = spark.createDataFrame([], "item_id string, text string")
    for found in (exact_duplicates.exact_duplicates(docs), near_duplicates.near_duplicates(docs), mixing.mixing_plan(docs),
                  decontaminate.find_contamination(docs, bench), licenses.scan_licenses(docs),
                  language.identify_language(docs, language.learn_profiles(docs)), backoff_lm.score_texts(backoff_lm.count_ngrams(docs, F.lit(True))),
                  quality.score_quality(docs, quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int")))):
        assert found.count() == 0
