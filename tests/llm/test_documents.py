"""Languages, quality, personal data, mixing and page texts on small invented rows."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from proclens.llm.languages import held_out, identify_languages, in_known_languages, learn_languages
from proclens.llm.main_text import content_side, main_text
from proclens.llm.mixing import mixed, mixing_plan, source_targets
from proclens.llm.personal_data import disguised_spans, document_personal_data, find_personal_data, in_order, plain_spans, redact_personal_data
from proclens.llm.quality import learn_quality, score_quality

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def accepted(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(digits[::-1]))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in text.split(".")), "phone": 10 <= len(digits) <= 15}[kind]


#: Made-up identifiers and fragments of them.
FRAGMENTS = ["a@b.c", "@", ".", "1", "255", "300", "1.2.3.4", "4929348385146306", " ", "-", "+1 (017) 555-7713", "+", "0001", "é", "b.c@d.e"]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=9).map("".join))
@settings(max_examples=400, deadline=None)
def test_plain_identifiers_equal_the_plain_patterns(text):
    want = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if accepted(k, m[0])]
    assert plain_spans(text) == in_order(want)


@pytest.mark.parametrize(  # made-up identifiers
    ("text", "hidden"),
    [
        ("write john.doe [at] example [dot] com now", "john.doe [at] example [dot] com"),
        ("or john at example dot com.", "john at example dot com"),
        ("to jоhn@exаmple.com", "jоhn@exаmple.com"),
        ("call plus one four one five five five five one two three four", "plus one four one five five five five one two three four"),
        ("from 192 dot 168 dot 0 dot 1", "192 dot 168 dot 0 dot 1"),
        ("we sat at home, one two three, and the dot was red", None),
        ("call plus 49 170 1234567", "plus 49 170 1234567"),
        ("from 192.168.one.10", "192.168.one.10"),
        ("from 192.168.0.one zero", "192.168.0.one zero"),
        ("call +49 170 four 123 567", "+49 170 four 123 567"),
        ("call +1 415 five five 5 0134 now", "+1 415 five five 5 0134"),
        ("call +1 415 555 01 three four now", "+1 415 555 01 three four"),
        ("call +49 170 1234 seven, bye", "+49 170 1234 seven"),
        ("call plus 1 415 555 0134 one day", "plus 1 415 555 0134"),
        ("card 4929\u00a03483\u00a08514\u00a06306.", "4929\u00a03483\u00a08514\u00a06306"),
        ("take one 4929\u20113483\u20108514\u20136306", "4929\u20113483\u20108514\u20136306"),
        ("call +49\u202f170\u202f1234567", "+49\u202f170\u202f1234567"),
        ("call \u202a+49 170 1234\u2060567\u202c", "+49 170 1234\u2060567"),
        ("from \U0001d7cf\U0001d7d7\U0001d7d0.168.\u0661.\u0662 \U0001f600", "\U0001d7cf\U0001d7d7\U0001d7d0.168.\u0661.\u0662"),
        ("to john\ufe6bexample\u2024com", "john\ufe6bexample\u2024com"),
        ("F\u0130VE 5 and f\u0131ve 5", None),
    ],
)
def test_disguised_identifiers_map_back_to_the_source(text, hidden):
    assert [text[a:b] for _, a, b in disguised_spans(text, plain_spans(text))] == ([hidden] if hidden else [])


#: Made-up fragments of disguised identifiers.
DISGUISES = ["one", "Five", "oh", " ", "-", ".", "1", "192", "4155550134", "+", "plus ", "a", "b.org", " at ", "(at)", " dot ", "[ . ]", "<punkt>"]


@given(st.lists(st.sampled_from(DISGUISES), max_size=12).map("".join))
@settings(max_examples=1000, deadline=None)
def test_an_unrelated_word_changes_no_finding(text):
    before = "anecdotes;"
    longer = disguised_spans(before + text, plain_spans(before + text))
    assert disguised_spans(text, plain_spans(text)) == [(k, a - len(before), b - len(before)) for k, a, b in longer]


def test_document_digest(spark, tmp_dir):
    text = "1.2.3.4 or a@b.org or c (at) d.org"  # made-up identifiers
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    one, none = document_personal_data(spark, tmp_dir).orderBy("doc_id").collect()
    assert (one.n_email, one.n_ip, one.n_card, one.n_phone) == (2, 1, 0, 0)
    assert one.spans == "ip:0:7,email:11:18,email:22:34"
    assert one.base_sha256 == hashlib.sha256(b"ip:0:7,email:11:18").hexdigest()
    assert (none.spans, none.base_sha256) == ("", hashlib.sha256(b"").hexdigest())


def test_redaction_keeps_rows_and_other_columns(spark, documents):
    one = spark.createDataFrame([(1, "mail a@b.org or c (at) d.org"), (2, None)], "doc_id long, text string")
    assert [r.text for r in redact_personal_data(one).orderBy("doc_id").collect()] == ["mail [email] or [email]", None]
    partly = spark.createDataFrame([(1, "to jo\u2024hn@b.org\u2014now")], "doc_id long, text string")
    assert redact_personal_data(partly).first().text == "to [email]\u2014now"
    assert redact_personal_data(documents).exceptAll(documents).count() == 0
    assert find_personal_data(documents).where("size(spans) > 0").count() == 0


def test_targets_are_shared_again_until_none_is_above_its_bound(spark):
    sizes = {"a": 100, "b": 1, "c": 1, "d": 1000, "e": 0, None: 5}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table).collect()}
    weights = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1] * 2, strict=True))
    want, free = {}, set(sizes)
    while free:
        left = sum(sizes.values()) - sum(want.values())
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        above = {s for s in free if share[s] > 3 * sizes[s]}
        want |= {s: 3 * sizes[s] for s in above} if above else share
        free = free - above if above else set()
    assert got == pytest.approx(want)


def test_mix_repeats_and_meets_targets(spark, documents):
    rows = [(k, "w " * (1 + k % 7), "abc"[min(2, k % 8)]) for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing_plan(docs)
    for r in plan.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("n")).collect():
        assert r.n == pytest.approx(r.t, rel=0.01)
    assert plan.agg(F.max("copies")).first()[0] <= 3
    assert mixed(docs).count() == plan.agg(F.sum("copies")).first()[0]
    assert mixing_plan(documents).count() == documents.count() and mixed(documents).columns == documents.columns
    assert mixed(documents.limit(0)).count() == 0


def test_few_uneven_documents_come_near_their_target(spark):
    draw = random.Random(5)
    rows = [(k, "w " * int(draw.lognormvariate(4, 1)), f"s{k % 5}") for k in range(250)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sums = mixing_plan(docs).groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("n"))
    for r in sums.collect():
        assert r.n == pytest.approx(r.t, rel=0.05)


def test_columns_of_any_name_stay_as_they_are(spark, documents):
    names = ["size", "target", "copies", "seed", "whole", "of_source", "doc", "col"]
    docs = documents.withColumns({name: F.lit(name) for name in names})
    assert mixed(docs).select(*names).distinct().collect() == [tuple(names)]


def _prose(draw, language):
    syllables = {"xx": ["ka", "ro", "mi", "tu"], "yy": ["sch", "en", "pf", "ung"]}[language]
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(40))


def test_languages_of_documents_never_learned_from(spark, documents):
    draw = random.Random(2)
    rows = [(k, _prose(draw, lang), lang) for k in range(400) for lang in [("xx", "yy")[k % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 !", "yy")], "doc_id long, text string, lang string")
    trees = learn_languages(docs)
    told = identify_languages(docs, trees).withColumn("held_out", held_out()).collect()
    assert all(r.lang_pred == r.lang for r in told if r.held_out and r.doc_id < 900)
    assert {r.doc_id: (r.lang_pred, r.score) for r in told if r.doc_id >= 900} == dict.fromkeys((900, 901), ("und", 0.0))
    assert in_known_languages(docs).count() == 400
    assert {r.lang_pred for r in identify_languages(documents, None).collect()} == {"und"}
    assert in_known_languages(documents.limit(0)).count() == 0
    clashing = docs.withColumns({"score": F.lit("own"), "lang_pred": F.lit(3)})
    assert in_known_languages(clashing).select("score", "lang_pred").distinct().collect() == [("own", 3)]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert in_known_languages(unlabelled).count() == 400


def test_quality_of_unlabelled_documents(spark, documents):
    draw = random.Random(4)
    rows = [(k, _prose(draw, "xx") if k % 3 else re.sub(" ", "### ", _prose(draw, "xx")), "en", "s") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(0, 600, 4)], "doc_id long, quality int")
    model = learn_quality(docs, labels)
    scored = score_quality(docs, model).collect()
    assert sum((r.quality >= 0.5) == (r.doc_id % 3 > 0) for r in scored if r.doc_id % 4) > 440
    odd = {r.doc_id: r.quality for r in score_quality(documents, model).collect()}
    assert odd[5] == odd[6] == 0.0
    assert learn_quality(docs, labels.limit(0)) is None
    assert score_quality(documents, None).where("quality IS NULL").count() == documents.count()


def _cut_cost(leanings, ties, content):
    cost = sum(max(0, v) if not c else max(0, -v) for v, c in zip(leanings, content, strict=True))
    return cost + sum(w for a, b, w in ties if content[a] != content[b])


@given(st.lists(st.integers(-6, 6), min_size=1, max_size=8), st.randoms(use_true_random=False))
@settings(max_examples=200, deadline=None)
def test_labelling_has_the_least_cost(leanings, draw):
    n = len(leanings)
    ties = [(draw.randrange(n), draw.randrange(n), draw.randint(1, 4)) for _ in range(n)]
    ties = [t for t in ties if t[0] != t[1]]
    best = min(_cut_cost(leanings, ties, [bool(m >> k & 1) for k in range(n)]) for m in range(1 << n))
    assert _cut_cost(leanings, ties, content_side(leanings, ties)) == best


def test_main_text_of_pages():
    page = """<html><head><title>T</title><script>var a="</p>"</script></head><body><header>Site</header><nav><li><a href=x>Home</a></nav>
      <article><h1>Head&amp;line</h1><p>One <b>two</b>three<br>four<p>Is.<aside>Buy now</aside><p>Last&nbsp;one</article>
      <div class="comments"><article>I liked it very much, said a reader at great length.</article></div><footer>(c)</footer>"""
    assert main_text(page) == "Head&line One twothree four Is. Last one"
    assert main_text("") == main_text("<nav>Home</nav>") == ""
    assert main_text("only text, a < b") == "only text, a < b"


#: A made-up article with some short lines, and what may stand around it.
ARTICLE = [f"It is sentence {k} of an article about rivers and their banks." * (1 + k % 3) for k in range(6)] + ["Yes.", "One", "Two", "And so it ends, with a few more words."]
AROUND = """<nav><a href=/>Home</a> <a href=/n>News</a></nav>{}<div class="sidebar"><p>Our offers of the week, do not miss them.</p></div>
  <div class="comments"><p>I liked it very much, and so did all of my friends in town.</p><p>Me too.</p></div><footer>Copyright of the site</footer>"""


@pytest.mark.parametrize(
    "frame",
    ['<main class="content has-sidebar">{}</main>', '<article class="post tag-ads">{}</article>', '<div class="no-sidebar">{}</div>',
     '<form id="aspnetForm">{}</form>', '<div class="x7">{}</div>', "{}"],
)
def test_names_of_frames_hide_no_article(frame, monkeypatch):
    tags = ["p"] * 6 + ["p", "li", "li", "p"]
    article = "".join(f"<{t}>{text}</{t}>" for t, text in zip(tags, ARTICLE, strict=True))
    for page in (AROUND.format(frame.format(article)), frame.format(AROUND.format(article))):
        assert main_text(page) == " ".join(ARTICLE)
    if "x7" in frame:  # short lines stay for the sake of their neighbours
        monkeypatch.setattr("proclens.llm.main_text.SHARES_PARENT", 0)
        monkeypatch.setattr("proclens.llm.main_text.FOLLOWS", 0)
        assert main_text(page) != " ".join(ARTICLE)


def test_broken_and_long_pages():
    assert main_text("text <a " * 50_000) == "text"
    assert main_text("<p>" + "word " * 200_000) == ("word " * 200_000).strip()
    assert main_text("a > b and b <c") == "a > b and b"
