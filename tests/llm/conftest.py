import pytest

from proclens.llm.bpe import tokenizer_file


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return tokenizer_file()


@pytest.fixture(scope="session")
def documents(spark):
    """Invented documents with odd rows: nulls, repeats, no words, a long text, and a column that clashes."""
    base = " ".join(f"word{k}" for k in range(60))
    texts = {
        1: base, 2: base, 3: base.replace("word30", "other"), 4: "quite different words in this one here", 5: None, 6: "",
        7: " \n\t", 8: "Two words", 9: "two  WORDS", 10: "12 34 !!", 11: base + " tail " * 20_000,
    }
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i != 4 else None, "x") for i, t in texts.items()]
    rows += [rows[0], (None, "no id at all", "en", "s1", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ids string")
