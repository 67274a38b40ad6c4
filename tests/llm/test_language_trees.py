"""Code lengths of the context trees against escape coding spelled out symbol by symbol."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from proclens.llm.languages import LEAST_SEEN, code_lengths, learn


def plain_bits(corpora, language, text):
    """Bits of ``text`` when each context predicts what it has seen and escapes to the next shorter one."""
    grams = {k: Counter() for k in corpora}
    for k, texts in corpora.items():
        for t in texts:
            padded = [None] * 3 + list(t.lower().encode())
            for i in range(3, len(padded)):
                for depth in range(4):
                    grams[k][tuple(padded[i - depth : i]), padded[i]] += 1
    symbols = {None} | {s for g in grams.values() for _, s in g}
    frequent = set()
    for g in grams.values():
        totals = Counter()
        for (context, _), n in g.items():
            totals[context] += n
        frequent |= {c for c, n in totals.items() if len(c) == 3 and n >= LEAST_SEEN}

    def predict(context):
        counts = {s: n for s in symbols if (n := grams[language][context, s])}
        shorter = predict(context[1:]) if context else dict.fromkeys(symbols, 1 / len(symbols))
        if not counts:
            return shorter
        total, left = sum(counts.values()), sum(p for s, p in shorter.items() if s not in counts)
        escape = len(counts) / (total + len(counts)) if left > 0 else 0
        return {s: counts[s] / total * (1 - escape) if s in counts else escape * p / left for s, p in shorter.items()}

    padded, bits = [None] * 3 + [b if b in symbols else None for b in text.lower().encode()], 0.0
    for i in range(3, len(padded)):
        context = tuple(padded[i - 3 : i])
        bits -= math.log2(max(predict(context if context in frequent else context[1:])[padded[i]], 1e-9))
    return bits


def test_code_lengths_equal_plain_escape_coding_for_many_scripts():
    rng = random.Random(3)
    scripts = {"el": "αβγδ ε", "ru": "абвг д", "ja": "かなカナ漢字", "en": "abcd e"}
    corpora = {k: ["".join(rng.choices(letters, k=60)) for _ in range(12)] for k, letters in scripts.items()}
    corpora["xx"] = ["".join(map(chr, range(32, 1500))), "".join(map(chr, range(0x4E00, 0x4F00)))]
    trees = learn({k: pa.array(v) for k, v in corpora.items()})
    assert trees.width > 129
    texts = ["", "abba cd", "ГДЕ аб", "かな漢", "Ωmega \x01\U0001f600", corpora["en"][0][:30]]
    got = code_lengths(trees, pa.array(texts))
    for row, text in zip(got, texts, strict=True):
        assert list(row) == pytest.approx([plain_bits(corpora, k, text) for k in trees.languages], rel=1e-4)
