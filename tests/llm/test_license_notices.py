"""License phrases against a plain search, and notices with changes."""

import random
import re

import pytest

from proclens.llm.license_notices import PHRASES, license_spans, scan_licenses


def plain_places(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = []
    for label, phrase in PHRASES:
        wanted = phrase.split()
        places += [(k, label) for k in range(len(words)) if words[k : k + len(wanted)] == wanted]
    return len(words), places


def test_phrases_are_found_where_a_plain_search_finds_them(spark):
    rng = random.Random(2)
    parts = ["CC", "by", "by-NC", "general", "public", "License", "all", "Rights", "reserved", "é", "_", "all rights reserved.", "CC BY", "İ"]
    texts = [None, "", "cc", "CC BY cc by cc-by", "General Public  License" * 3, "x " * 50_000 + "all\nrights reserved"]
    texts += [rng.choice([" ", ", "]).join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)]
    rows = [(k, t, "clash") for k, t in enumerate(texts)]
    rows += [rows[3], rows[3], (3, "cc by", "clash"), (None, "cc by", "clash")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()
    want = []
    for doc_id, text, _ in rows:
        n_words, places = plain_places(text)
        starts = [at for at, _ in places]
        want.append((doc_id, n_words, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(want, key=str)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1 for r in got)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", "mit"),
        ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc"),
        ("Licensed under CC BY 4.0.", "cc-by"),
        ("Licensed under the Apache License, Version 2.0.", "apache-2.0"),
        ("This work is licensed under the GNU General Public License, version 3.", "gpl,gpl-3.0"),
        ("Permission is hereby granted, entirely free of charge, to any person obtaining one copy of this software", "mit"),
        ("redistribution and use in source or binary forms with or without modification are permitted", "bsd"),
        ("Permission to use the software is free of charge for any person. The license of this town is under review", ""),
    ],
)
def test_notices_survive_small_changes(spark, text, labels):
    got = scan_licenses(spark.createDataFrame([(1, f"Some words. {text} More words.")], "doc_id long, text string")).first()
    assert got.labels == labels


def test_spans_name_the_words_of_a_notice(spark):
    text = "by us released under the mit license and released under the mit license"
    spans = license_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("start").collect()
    assert [(s.label, s.start, s.end, s.share) for s in spans] == [("mit", 2, 7, 1.0), ("mit", 8, 13, 1.0)]


def test_only_built_in_functions(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert scan_licenses(docs).count() == 0
    plan = scan_licenses(spark.range(3).selectExpr("id AS doc_id", "'cc by' AS text"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
