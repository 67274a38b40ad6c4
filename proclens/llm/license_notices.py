"""License phrases and notices in texts, found by voting along diagonals.

Every pair of neighbouring words of a text is joined by its hash to the places where
the known phrases have that pair. All pairs of one occurrence have the same distance
between their place in the text and their place in the phrase, so hits are summed by
this distance, the diagonal. A word put in or left out moves the rest of a notice to a
neighbouring diagonal; those are merged before the span is checked against the phrase.
Only built-in functions are used, and only hits leave the task that read the text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proclens.llm.tables import read_table

#: Label and words of phrases that count only when all words stand consecutively.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]
#: Label and words of notices that may be slightly changed. At most 64 words each.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
]
#: Word pairs that a changed notice must share with the known one, of the longer of the two.
SHARED = 0.7
#: Words by which neighbouring parts of a changed notice may be shifted against each other.
SHIFT = 3


def words_of(text: Column) -> Column:
    """Lower-cased (A to Z) runs of ASCII letters and digits and of all characters beyond ASCII."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def word_pairs(texts: DataFrame, **keep: Column) -> DataFrame:
    """All pairs of neighbouring words of the column ``text``: ``at`` (from 0), ``first``, ``second``, ``hash``."""
    # Words and kept columns are settled first, so that the text itself isn't copied to every pair.
    split = texts.select(*(c.alias(name) for name, c in keep.items()), words_of(F.col("text")).alias("words"))
    pairs = F.arrays_zip(F.col("words").alias("first"), F.slice("words", 2, F.size("words")).alias("second"))
    return (
        split.select(*keep, F.posexplode(pairs).alias("at", "pair"))
        .where("pair.second IS NOT NULL")
        .select(*keep, "at", "pair.*")
        .withColumn("hash", F.xxhash64("first", "second"))
    )


def phrase_pairs(spark: SparkSession) -> DataFrame:
    """The word pairs of all phrases and notices with their places: one small row each."""
    known = [(*p, 0, 1.0) for p in PHRASES] + [(*n, SHIFT, SHARED) for n in NOTICES]
    rows = F.array(*(F.struct(F.lit(k), *map(F.lit, row)) for k, row in enumerate(known)))
    table = spark.range(1).select(F.inline(rows).alias("phrase", "label", "text", "shift", "needed"))
    kept = {name: F.col(name) for name in ("phrase", "label", "shift", "needed")}
    return word_pairs(table, **kept, pairs=F.size(words_of(F.col("text"))) - 1)


def license_spans(docs: DataFrame) -> DataFrame:
    """Every place of a license phrase or notice in the texts of ``docs``.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``text_hash`` (tells versions
    of a repeated id apart), ``label``, ``exact`` (a phrase, word for word), ``start`` and
    ``end`` (words from 0, end exclusive) and ``share`` (word pairs in common). Equal rows
    count once; null texts and texts of one word have no spans.
    """
    # The phrases are constants, so the side sent to every task doesn't grow with the corpus.
    known = F.broadcast(phrase_pairs(docs.sparkSession)).alias("known")
    own = word_pairs(docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")).alias("own")
    same = (F.col("own.hash") == F.col("known.hash")) & (F.col("own.first") == F.col("known.first"))
    hits = own.join(known, same & (F.col("own.second") == F.col("known.second")))

    place = ["doc_id", "text_hash", "phrase", "label", "shift", "needed", "pairs"]
    seen = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("known.at"))
    diagonals = hits.groupBy(*place, (F.col("own.at") - F.col("known.at")).alias("diagonal")).agg(
        F.bit_or(seen).alias("seen"), F.min("own.at").alias("start"), F.max("own.at").alias("last")
    )
    in_text = Window.partitionBy("doc_id", "text_hash", "phrase").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_text) > F.col("shift"), F.lit(True))
    spans = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(in_text))
        .groupBy(*place, "span")
        .agg(F.bit_or("seen").alias("seen"), F.min("start").alias("start"), F.max("last").alias("last"))
    )
    share = F.bit_count("seen") / F.greatest(F.col("pairs"), F.col("last") - F.col("start") + 1)
    return spans.withColumn("share", share).where("share >= needed").select(
        "doc_id",
        "text_hash",
        "label",
        (F.col("shift") == 0).alias("exact"),
        "start",
        (F.col("last") + 2).alias("end"),
        "share",
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """What license phrases and notices each row of ``docs`` holds.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_base`` (places of
    exact phrases), ``first_word`` and ``last_word`` (smallest and largest start of these, null
    without any), ``base_labels``, ``labels`` (also of changed notices; both sorted and joined
    by commas) and ``score``, the best share of a phrase or notice found, 0 without any.
    A null text counts as empty.
    """
    labels = F.collect_set("label"), F.collect_set(F.when(F.col("exact"), F.col("label")))
    found = (
        license_spans(docs)
        .groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
        .agg(
            F.count_if("exact").alias("n_base"),
            F.min(F.when(F.col("exact"), F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(F.col("exact"), F.col("start"))).cast("long").alias("last_word"),
            F.array_join(F.sort_array(labels[1]), ",").alias("base_labels"),
            F.array_join(F.sort_array(labels[0]), ",").alias("labels"),
            F.max("share").alias("score"),
        )
    )
    n_words = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(n_words, F.lit(0)).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return sized.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
