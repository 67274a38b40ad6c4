"""Survivors of filters and their orders against a plain count."""

import itertools
import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from proclens.llm.filter_audit import audit_filters, positional_popcount


@given(st.lists(st.integers(0, 2**32 - 1), max_size=200))
def test_popcount_of_every_position(words):
    want = [sum(w >> bit & 1 for w in words) for bit in range(32)]
    assert positional_popcount(np.array(words, np.uint32)).tolist() == want


def fails(docs):
    """The filters that each row fails, by the plain definitions."""
    out = []
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A"} if len(words) < 50 else set()
        failed |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
        failed |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else set()
        failed |= {"D"} if re.search("[#$%&*|]", text) else set()
        if doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs):
            failed.add("E")
        out.append((doc_id, source or "", failed))
    return out


def test_every_order_equals_filtering_one_by_one(spark):
    rng = random.Random(4)
    texts = [None, "", "  x", " ".join(f"w{k}" for k in range(50)), " ".join(f"W{k}" for k in range(60)) + " \U0001f600 $"]
    texts += [" ".join(rng.choice(["a", "Bc", "d#", f"w{k}", f"v{k}", "é"]) for k in range(rng.choice([49, 50, 70]))) for _ in range(12)]
    docs = [(i, rng.choice(texts), rng.choice(["s1", "s2", "", None])) for i in range(80)]
    docs += [docs[3], docs[3], (None, texts[3], "s1"), (500, "long " * 30_000, "only")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 90, 2)]
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))

    want = {}
    for part in {s or "" for *_, s in docs}:
        rows = [(i, f) for i, p, f in fails(docs) if p == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                lost = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                failing = sum(name in f for _, f in rows)
                total[name] += len(lost)
                want[part, "".join(order), step] = [
                    len(left), len(lost), failing - len(lost), sum(f == {name} for _, f in rows),
                    sum(i in good for i in lost), sum(i in toxic for i in lost),
                ]
        for (p, order, step), figures in want.items():
            if p == part:
                figures.append(total[order[step - 1]])

    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, source string, failed string")
    marks = spark.createDataFrame(labels + labels[:3], "doc_id long, quality int, toxic int")
    got = audit_filters(table, marks).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == want
    assert len(got) == len(want)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
