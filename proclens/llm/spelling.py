"""Words that are spelling variants of commoner words, found with bit-sliced word lists.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Within a list of words, a bitset for every position and letter says which words have it
there. Reading a word letter by letter then updates, for all words of the list at once,
the set that agrees so far and the sets that differ in one letter, the latter compared
at the same place or one place before or behind.

Such a list must stay short, so words are dealt to lists by the letters that near words
share: all those outside a range of places that holds the difference. A list that gets too
long is split by halving its range. Once the range is a single place, no list can have more
words than pairs of letters, so lists are bounded for any vocabulary and nothing is left out.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proclens.llm.tables import stored
from proclens.session import checkpoint_root

#: Words of a list beyond which it is split.
LONGEST_LIST = 8192
#: A variant's form is at least this many times as frequent.
TIMES = 5
#: Letters of a word beyond which it is compared apart from shorter ones.
USUAL_LENGTH = 64
#: Words that are compared with their list in one go.
AT_ONCE = 512
LIST = ["shorter", "low", "high", "left", "right"]


def vocabulary(docs: DataFrame, letters: int = 6, occurrences: int = 5) -> DataFrame:
    """Distinct words of the column ``text`` and how often each occurs (``n``).

    Words are runs of A to Z, a to z and U+00C0 to U+00FF, with only A to Z lower-cased.
    Shorter and rarer ones are left out. Null texts have no words.
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = F.regexp_extract_all(lowered, F.lit(r"[a-zÀ-ÿ]+"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).where(F.length("word") >= letters)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= occurrences)


def _listed(words: DataFrame, low: Column, high: Column) -> DataFrame:
    """Words with the letters outside the places ``low`` to ``high``, counted in the shorter word of a pair."""
    behind = F.greatest(F.col("shorter") - high, F.lit(0))
    return words.select(
        "word", "n", "shorter", low.alias("low"), high.alias("high"),
        F.substring("word", F.lit(1), low).alias("left"),
        F.substring("word", F.length("word") - behind + 1, behind).alias("right"),
    )


def word_lists(words: DataFrame, longest: int = LONGEST_LIST) -> DataFrame:
    """Deal the words to lists such that every near pair meets in the list of its first difference.

    A word stands in lists for pairs whose shorter word has its own length, and one letter less.
    """
    length = F.length("word")
    both = words.withColumn("shorter", F.explode(F.array(length, length - 1)))
    open_lists = stored(_listed(both, F.lit(0), F.col("shorter") + 1), "word_lists")
    done = open_lists.limit(0)
    while True:
        sizes = open_lists.groupBy(*LIST).agg(F.count("*").alias("size"))
        too_long = stored(sizes.where((F.col("size") > longest) & (F.col("high") - F.col("low") > 1)), "long_lists")
        if too_long.isEmpty():
            return done.union(open_lists)
        done = done.union(open_lists.join(too_long, LIST, "left_anti").select(open_lists.columns))
        split = open_lists.join(too_long, LIST, "left_semi")
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct(F.col("low").alias("a"), middle.alias("b")), F.struct(middle.alias("a"), F.col("high").alias("b")))
        split = split.select("word", "n", "shorter", F.explode(halves).alias("half"))
        open_lists = stored(_listed(split, F.col("half.a"), F.col("half.b")), "word_lists")


def near_words(words: pd.DataFrame) -> pd.DataFrame:
    """Per word of some lists: how many words of its own list are near, and the most frequent of them.

    Only differences within the places of the list count, so a pair that shares several lists counts once.
    """
    words = words.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    own_list = words.groupby(LIST, sort=False).ngroup().to_numpy()
    long = words["word"].str.len().to_numpy() > words["shorter"].to_numpy()
    low, high = words["low"].to_numpy(), words["high"].to_numpy()
    width = int(words["word"].str.len().max()) + 2
    # All letters lie below U+0100, so a word is a row of bytes; zeros follow its end.
    letters = np.array([w.encode("latin-1") for w in words["word"]], f"S{width}").view(np.uint8).reshape(-1, width)

    def members(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each letter, the bitset of words that have it, behind an empty one; and each letter's row."""
        present = np.unique(values)
        rows = np.zeros(256, np.int64)
        rows[present] = np.arange(1, len(present) + 1)
        bits = np.packbits(present[:, None] == values[None, :], axis=1)
        return np.concatenate([np.zeros_like(bits[:1]), bits]), rows

    at = [members(letters[:, place]) for place in range(width)]
    long_words = np.packbits(long)
    count, best = np.zeros(len(words), np.int64), np.full(len(words), -1)
    for start in range(0, len(words), AT_ONCE):
        some = slice(start, start + AT_ONCE)
        same = np.packbits(own_list[some, None] == own_list[None, :], axis=1)
        replaced, inserted, deleted = (np.zeros_like(same) for _ in range(3))
        for place in range(width - 1):
            here, behind, before = (
                bits[rows[letters[some, place]]] for bits, rows in (at[place], at[place + 1], at[max(place - 1, 0)])
            )
            differs = same & ~here
            differs[(place < low[some]) | (place >= high[some])] = 0
            same &= here
            replaced = replaced & here | differs
            inserted = (inserted | differs) & behind
            deleted = deleted & before | differs
        near = replaced | inserted | deleted
        near[long[some]] &= ~long_words
        found = np.unpackbits(near, axis=1, count=len(words))
        count[some] = found.sum(axis=1)
        best[some] = np.where(count[some] > 0, found.argmax(axis=1), -1)
    top = words.reindex(best)
    return pd.DataFrame({
        "word": words["word"], "n": words["n"], "n_near": count,
        "best": top["word"].where(best >= 0, None).to_numpy(), "best_n": top["n"].fillna(0).astype("int64").to_numpy(),
    })


def _with_roots(variants: DataFrame) -> DataFrame:
    """Follow forms to the last one. Every pass doubles the steps taken, and forms get more frequent
    with every step, so a few passes do."""
    checkpoint_root(variants.sparkSession)
    steps = variants.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = steps.toDF("root", "further")
        longer = steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further").checkpoint()
        if longer.where("further IS NOT NULL").isEmpty():
            break
        steps = longer.drop("further")
    return variants.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, longest: int = LONGEST_LIST) -> DataFrame:
    """Words of the texts of ``docs`` with the commoner words that they are variants of.

    One row per word of at least 6 letters that occurs 5 times or more: ``word``; ``form``, its
    most frequent near word (of equals the first in code-point order) if that is 5 times as
    frequent, else null; ``root``, the last word reached by following forms, the word itself
    without any; ``n``, its occurrences; ``n_near``, its near words; ``form_n``, those of the form.
    Repeated rows of ``docs`` count again; without words there are no rows.
    """
    lists = stored(word_lists(stored(vocabulary(docs), "vocabulary"), longest), "all_word_lists")
    # Short lists share a task. Unusually long words stay apart, since every word is padded to the longest.
    bins = lists.count() // longest + 1
    apart = F.when(F.col("shorter") > USUAL_LENGTH, F.col("shorter"))
    ranked = F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("rank"), "best"))
    nearest = (
        lists.groupBy(F.pmod(F.xxhash64(*LIST), F.lit(bins)).alias("bin"), apart.alias("apart"))
        .applyInPandas(near_words, "word string, n long, n_near long, best string, best_n long")
        .groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), F.min(ranked).alias("top"))
    )
    common = -F.col("top.rank") >= TIMES * F.col("n")
    variants = nearest.select(
        "word", F.when(common, F.col("top.best")).alias("form"), "n", "n_near", F.when(common, -F.col("top.rank")).alias("form_n")
    )
    return _with_roots(stored(variants, "variants")).select("word", "form", "root", "n", "n_near", "form_n")
