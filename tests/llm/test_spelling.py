"""Spelling variants against a comparison of all words with all others."""

import random
import re
from collections import Counter

import pandas as pd
import pytest

from proclens.llm.spelling import near_words, spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def expected(texts):
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    n = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 6)
    n = {w: k for w, k in n.items() if k >= 5}
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return rows


def invented_texts(seed):
    """Made-up words with errors, many of them with repeated letters, and one letter pattern in a third of all."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abÉéÿ", k=rng.randrange(5, 9))) for _ in range(120)]
    words += ["prefix" + "".join(rng.choices("ab", k=3)) for _ in range(60)] + ["aaaaaaa", "aaaaaa", "aaaaaaaa", "x" * 300]
    texts = []
    for word in words:
        texts.append(f"{word} " * rng.choice([1, 4, 5, 30, 200]))
        for _ in range(2):
            k = rng.randrange(len(word))
            changed = word[:k] + rng.choice(["", "a", "b" + word[k]]) + word[k + 1 :]
            texts.append(f"{changed.upper() if changed.isascii() else changed}, " * rng.choice([5, 6, 150]))
    return [*texts, None, "", "123 ab×cd÷", texts[0]]


@pytest.mark.parametrize("longest", [8192, 20])
def test_variants_equal_a_comparison_of_all_pairs(spark, longest):
    texts = invented_texts(longest)
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    got = spelling_variants(docs, longest).collect()
    assert {tuple(r) for r in got} == expected(texts)
    assert len(got) == len({r.word for r in got})


def test_a_word_compared_with_its_list():
    words = ["planet", "planets", "plante", "plaet", "planét", "planetÿ", "splanet"]
    rows = pd.DataFrame({"word": words, "n": range(7, 0, -1)}).assign(shorter=6, low=0, high=7, left="", right="")
    got = near_words(rows[rows["word"].str.len() >= 6]).set_index("word")
    assert got.loc["planet", "n_near"] == 4
    assert got.loc["planets", ["n_near", "best"]].tolist() == [1, "planet"]
    assert got.loc["plante", "n_near"] == 0


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(1, None)], "doc_id long, text string")).count() == 0
