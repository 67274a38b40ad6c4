"""How text filters interact: what each one removes, in every order of applying them.

A document that fails some filters survives exactly the subsets of filters that hold
none of these. The subsets are numbered by their bits, so with five filters a document
becomes one 32-bit word whose bit S says whether it survives subset S. Adding up the
words bit by bit gives the survivors of all 32 subsets at once, and every figure of
every order is a difference of two of them: the corpus is read once, not once per order.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proclens.llm.tables import read_table, stored

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
#: For each set of failed filters, the subsets of filters that a document survives.
SURVIVAL_WORDS = np.array(
    [sum(1 << subset for subset in range(SUBSETS) if not subset & failed) for failed in range(SUBSETS)], np.uint32
)
REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> list[Column]:
    """Whether a text is too short, too repetitive, too loud or has symbols: filters A to D."""
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    n_words, distinct = F.size(words), F.size(F.array_distinct(words))
    length = F.length(text)
    capitals = length - F.length(F.translate(text, string.ascii_uppercase, ""))
    return [n_words < 50, 100 * distinct < 65 * n_words, 100 * capitals > 5 * length, text.rlike("[#$%&*|]")]


def failed_filters(docs: DataFrame) -> DataFrame:
    """The filters that each row of ``docs`` fails, as the bits of ``failed``, first filter lowest.

    ``docs`` has ``doc_id``, ``text`` and ``source``; returns ``doc_id``, ``part``
    (the source, '' for null) and ``failed``. A null text counts as empty. Filter E
    fails every document whose text a smaller id has too. Of rows that repeat an id
    and its text none is a copy of another, and a row without an id is never a copy.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(text_failures(text))]
    marked = stored(
        docs.select(
            "doc_id",
            F.coalesce("source", F.lit("")).alias("part"),
            sum(bits[1:], bits[0]).alias("failed"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        ),
        "failed_filters",
    )
    # Texts with many copies are reduced before the shuffle, and found again by id, so no task gets them all.
    firsts = marked.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    is_first = (marked.doc_id == firsts.first_id) & (marked.digest == firsts.digest)
    copied = F.col("first_id").isNull() & F.col("doc_id").isNotNull()
    return marked.join(firsts, is_first, "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copied, 1 << 4).otherwise(0)).alias("failed")
    )


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders work on all 32 positions at once: three words of one weight
    become a sum of that weight and a carry of twice the weight, until one word of
    each weight is left. Its bits are binary digits of the 32 counts.
    """
    counts, weight = np.zeros(32, np.int64), 0
    while len(words):
        carries = []
        while len(words) > 1:
            third = -(-len(words) // 3)
            a, b, c = np.concatenate([words, np.zeros(3 * third - len(words), np.uint32)]).reshape(3, third)
            carries.append(a & b | c & (a ^ b))
            words = a ^ b ^ c
        counts += (words[0] >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64) << weight
        words, weight = np.concatenate(carries) if carries else words[:0], weight + 1
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = SURVIVAL_WORDS[batch["failed"].to_numpy()]
        good, toxic = (batch[c].to_numpy(zero_copy_only=False) for c in ("good", "toxic"))
        parts = batch["part"].dictionary_encode()
        codes = parts.indices.to_numpy()
        by_part = np.argsort(codes, kind="stable")
        ends = np.cumsum(np.bincount(codes, minlength=len(parts.dictionary)))
        for part, rows in zip(parts.dictionary.to_pylist(), np.split(by_part, ends[:-1]), strict=True):
            counts = [positional_popcount(words[r]) for r in (rows, rows[good[rows]], rows[toxic[rows]])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * SUBSETS), pa.array(range(SUBSETS), pa.int32()), *map(pa.array, counts)],
                ["part", "subset", "docs", "good", "toxic"],
            )


def subset_survivors(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each ``part`` that survive each ``subset`` of the filters.

    ``failed`` comes from :func:`failed_filters`. ``docs`` counts all survivors, ``good``
    those with quality 1 and ``toxic`` those with toxic 1 in ``labels``; a document
    without a label is neither. Rows that repeat an id in ``labels`` count as one.
    """
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    return (
        failed.join(marks, "doc_id", "left")
        .select("part", "failed", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
        .mapInArrow(_survivors, "part string, subset int, docs long, good long, toxic long")
        .groupBy("part", "subset")
        .agg(*(F.sum(c).alias(c) for c in ("docs", "good", "toxic")))
    )


def _orders(survivors: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its survivors of each subset."""
    docs, good, toxic = survivors.sort_values("subset")[["docs", "good", "toxic"]].to_numpy().T
    bits = {name: 1 << k for k, name in enumerate(FILTERS)}
    everything, rest = SUBSETS - 1, len(FILTERS) - 1
    shapley = {
        name: sum(
            math.factorial(s.bit_count()) * math.factorial(rest - s.bit_count()) * (docs[s] - docs[s | bit])
            for s in range(SUBSETS)
            if not s & bit
        )
        for name, bit in bits.items()
    }
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = bits[name]
            after = before | bit
            removed = docs[before] - docs[after]
            rows.append((
                survivors["part"].iloc[0], "".join(order), step, docs[after], removed,
                docs[0] - docs[bit] - removed, docs[everything ^ bit] - docs[everything],
                good[before] - good[after], toxic[before] - toxic[after], shapley[name],
            ))
            before = after
    return pd.DataFrame(rows, columns=[field.split()[0] for field in REPORT.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from each part of ``docs``, for all orders of the five filters.

    One row per ``part``, ``filter_order`` and ``step``: documents ``kept`` after the
    step and ``removed`` by it, ``redundant`` (failing its filter, but removed before),
    ``unique_fails`` (failing no other filter), good and toxic documents lost, and
    ``shapley``, the filter's removals summed over all orders. Without documents there
    are no rows. See :func:`failed_filters` for nulls and repeated rows.
    """
    return subset_survivors(failed_filters(docs), labels).groupBy("part").applyInPandas(_orders, REPORT)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents, by source."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
