"""Encoding and prefix counts against the tokenizers library."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from proclens.llm.bpe import ByteBpe, decode_documents, encode_and_decode, encode_documents, load_bpe
from proclens.llm.token_counts import load_counter, longest_within, prefix_tables, token_counts, tokens_in_first

LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
PIECES = ["a", "aa", "the", "ing", "  ", " ", "\n", "\t", "'re", "'s", "'", "é", "日本", "5", "55", "!", "<|endoftext|>", "<|", "\x00", "\x85"]
texts = st.lists(st.sampled_from(PIECES) | st.text(max_size=3), max_size=14).map("".join)


def expected(text: str) -> list[int]:
    return LIBRARY.encode(text, add_special_tokens=False).ids


@given(st.lists(texts, max_size=5))
@settings(max_examples=150, deadline=None)
def test_ids_equal_the_library_and_decode_to_the_text(tokenizer, batch):
    bpe: ByteBpe = load_bpe(tokenizer)
    packed = bpe.encode_batch(batch)
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [expected(t) for t in batch]
    assert [bpe.decode(p) for p in packed] == batch


@given(texts)
@settings(max_examples=150, deadline=None)
def test_every_prefix_count_equals_a_new_encoding(tokenizer, text):
    counts = load_counter(tokenizer).table(text).tolist()
    assert counts == [len(expected(text[:n])) for n in range(len(text) + 1)]


def test_tables_round_trip_and_answer_budgets(spark, documents):
    rows = encode_and_decode(documents).collect()
    assert len(rows) == documents.count() and all(r.decoded == (r.text or "") for r in rows)
    assert all(r.decoded == (r.text or "") for r in decode_documents(encode_documents(documents)).collect())
    for r in token_counts(documents, limit=5).collect():
        size = len(expected(r.text or ""))
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (size, len((r.text or "").encode()), size > 5)
    short = documents.where("length(text) < 1000 OR text IS NULL")
    asked = prefix_tables(short).select("text", tokens_in_first(7).alias("first"), longest_within(3).alias("fits"))
    for r in asked.collect():
        text = r.text or ""
        assert r.first == len(expected(text[:7]))
        assert r.fits == max(n for n in range(len(text) + 1) if len(expected(text[:n])) <= 3)


def test_empty_table(spark, documents):
    assert encode_and_decode(documents.limit(0)).count() == token_counts(documents.limit(0)).count() == 0
