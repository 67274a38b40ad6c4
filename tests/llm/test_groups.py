"""Near copies, similar vectors, top-k search and components against brute force."""

import random
import re
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from proclens.llm.components import connected_components
from proclens.llm.near_copies import fewest_matches, near_copies, without_near_copies
from proclens.llm.nearest_vectors import nearest_vectors
from proclens.llm.similar_vectors import similar_vectors


def components(nodes, links):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def shingles(text, width):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (130, 129), (3, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 1 if n <= 40 else 100 for n in [*range(2, 41), *range(101, 131)]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies_equal_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    texts = []
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([3, 20, 90, 150]))
        for edits in [0, 0, *range(12)] * 2:
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", "  "]
    draw.shuffle(texts)
    rows = list(enumerate(texts, 10))
    sets = {i: shingles(t, 4) for i, t in rows}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = components(sets, links)
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), "0.8", 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), want[i], want[i] == i) for i, s in sets.items()
    }


def test_odd_documents(spark, documents):
    got = near_copies(documents)
    assert got.count() == documents.count()
    groups = {r.doc_id: r.component_id for r in got.collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 1, None: None}
    kept = without_near_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 10]
    assert near_copies(documents.limit(0)).count() == 0


def test_pairs_at_the_threshold_are_rarely_given_up():
    draw, share = np.random.default_rng(1), Fraction("0.8")
    matches = draw.binomial(160, 0.8, 100_000)
    assert (matches < fewest_matches(160, share)).mean() < 1e-3
    assert fewest_matches(160, share) > 80


def vectors():
    draw = np.random.default_rng(3)
    base = draw.normal(size=(30, 8))
    near = base[draw.integers(0, 30, 170)] + draw.normal(size=(170, 8)) * draw.choice([0, 0.03, 0.08], (170, 1))
    rows = [(k, [float(x) for x in v], int(k % 2)) for k, v in enumerate(np.concatenate([base, near]))]
    bad = [None, [], [0.0] * 8, [None, 1.0], [float("nan")] * 8, [float("inf")] * 8]
    return rows + [(900 + k, v, 1) for k, v in enumerate(bad)] + [(950, rows[0][1], None)]


def test_similar_vectors_equal_brute_force(spark):
    rows = vectors()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 900}
    links = [(i, j) for i in unit for j in unit if i < j and i % 2 == j % 2 and unit[i] @ unit[j] >= 0.98]
    want = components([r[0] for r in rows], links)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(table).collect()}
    assert got == {i: (sum(i in pair for pair in links), want[i], want[i] == i) for i, _, _ in rows}
    assert similar_vectors(table.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark):
    rows = vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    whole = {i: np.floor(64 * np.array(v)) for i, v, _ in rows if i < 900 or i == 950}
    want = {
        (q, rank): (i, int(-score))
        for q in whole if q % 20 == 0
        for rank, (score, i) in enumerate(sorted((-(whole[q] @ whole[i]), i) for i in whole if i != q)[:20], 1)
    }
    found = nearest_vectors(table.where("vec_id NOT IN (901, 902)"), F.col("vec_id") % 20 == 0).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == want
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert nearest_vectors(table.where("vec_id < 4"), F.col("vec_id") == 2).count() == 3
