"""Token alignment against a plain version that encodes whole texts.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from newsmetrics.llm import alignment
from tests.llm.test_operators import ODD, corpus

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [*ODD, "The river  walks, slowly.\n\nUnder\tthe old bridge!", "<|endoftext|> and <s> </s> <unk> <0x0A>", "naïve façade — 東京 😀 𐍈",
         "a▁b", "   lead", "trail   ", "\x00 zero", "　wide", "é decomposed", "x = 10_000; // 3.14", "The river walks again"]


def plain(texts):
    """Groups, links and token counts by walking both token rows of each text."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    first.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    out = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts_a = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        parts_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == b" " + text.encode():
            out.append(([], [], [], []))
            continue
        groups, links, i, j, left, right, at_a, at_b = [], [], 0, 0, [], [], 0, 0
        while i < len(a) or j < len(b):
            if at_a <= at_b:
                at_a, left, i = at_a + len(parts_a[i]), left + [a[i]], i + 1
            else:
                at_b, right, j = at_b + len(parts_b[j]), right + [b[j]], j + 1
            if at_a == at_b:
                groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
                links.append((left[-1], right[-1]))
                left, right = [], []
        out.append((a, b, groups, links))
    return out


def test_alignment(spark):
    expected = plain(TEXTS)
    counts = Counter(link for *_, links in expected for link in links)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(corpus(spark, TEXTS), A, B).collect()}
    assert got == {i: (len(a), len(b), len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
                       hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
                   for i, (a, b, groups, links) in enumerate(expected)}
    assert sum(not a for a, *_ in expected) < len(TEXTS) / 2


def test_empty_table(spark):
    assert alignment.align_tokenizers(corpus(spark, ["x"]).limit(0), A, B).collect() == []
