"""Near-duplicate documents: banded MinHash candidates, checked sequentially, confirmed exactly.

Two documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold. The work is arranged so that no step grows with the square
of the corpus and no group has to fit in one task:

1. Every text is reduced to its MinHash bands and a fingerprint of its whole
   set. Texts with equal sets form a class that one document stands for.
2. Classes that share a band are joined into candidate clusters, each band by
   links to its smallest member, so a bucket of m members costs m links.
3. A cluster is cut into chunks, and each pair of chunks is compared in one
   small group. Signatures are compared a batch at a time: a pair is dropped as
   soon as the posterior probability that it reaches the threshold falls under
   ``MISS``. What remains is confirmed on the full sets. Only links that connect
   something new leave the group.
4. Connected components of those links give the groups of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proclens.llm.components import connected_components
from proclens.llm.shingles import mix, shingle_sets
from proclens.llm.tables import read_table, sliced, stored

#: With 32 bands of 5 values a pair at similarity 0.8 shares no band with probability 3e-6.
BANDS, BAND_ROWS = 32, 5
#: A pair is dropped when its similarity reaches the threshold with less than this probability.
MISS = 1e-6
#: Signature values compared before each decision.
BATCH = 32
#: Members of a cluster in one chunk; a group compares two chunks.
CHUNK = 64

_draw = np.random.default_rng(11)
_FACTOR = _draw.integers(0, 2**32, (BANDS * BAND_ROWS, 1), dtype=np.uint32) | np.uint32(1)
_OFFSET = _draw.integers(0, 2**32, (BANDS * BAND_ROWS, 1), dtype=np.uint32)


def signature(members: np.ndarray) -> np.ndarray:
    """MinHash values of a set of 64-bit hashes."""
    values = (members >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTOR), 2**32 - 1, np.uint32)
    for at in range(0, len(values), 512):
        np.minimum(least, (_FACTOR * values[at : at + 512] + _OFFSET).min(axis=1), out=least)
    return least


def band_keys(sign: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    rows = sign.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(31) + rows[:, k])
    return keys


@cache
def fewest_matches(compared: int, similarity: Fraction, miss: float = MISS) -> int:
    """Matches among ``compared`` signature values below which a pair is given up.

    Under a uniform prior the similarity of a pair with m matches in n values is
    Beta(m + 1, n - m + 1), whose tail above t equals P(Binomial(n + 1, t) <= m).
    """
    t, tail = float(similarity), 0.0
    for m in range(compared + 1):
        tail += comb(compared + 1, m) * t**m * (1 - t) ** (compared + 1 - m)
        if tail >= miss:
            return m
    return compared


def linked_pairs(ids: list[int], sets: list[np.ndarray], similarity: Fraction) -> list[tuple[int, int]]:
    """Links that connect every group of similar sets, at most one for each set."""
    signs = np.array([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    num, den = similarity.numerator, similarity.denominator
    free, links = np.ones(len(ids), bool), []
    for start in range(len(ids)):
        queue = [start] if free[start] else []
        free[start] = False
        while queue:
            x = queue.pop()
            near = np.flatnonzero(free)
            near = near[(sizes[near] * den >= num * sizes[x]) & (sizes[x] * den >= num * sizes[near])]
            matches = np.zeros(len(near), np.int64)
            for at in range(0, signs.shape[1], BATCH):
                if not len(near):
                    break
                matches += (signs[near, at : at + BATCH] == signs[x, at : at + BATCH]).sum(axis=1)
                likely = matches >= fewest_matches(min(at + BATCH, signs.shape[1]), similarity)
                near, matches = near[likely], matches[likely]
            if len(near):
                flat = np.concatenate([sets[k] for k in near])
                place = np.minimum(np.searchsorted(sets[x], flat), sizes[x] - 1)
                begins = np.concatenate([[0], np.cumsum(sizes[near])[:-1]])
                common = np.add.reduceat((sets[x][place] == flat).astype(np.int64), begins)
                near = near[common * den >= num * (sizes[x] + sizes[near] - common)]
                free[near] = False
                links += [(ids[x], ids[k]) for k in near if ids[x] != ids[k]]
                queue += near.tolist()
    return links


def _sketches(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sizes, keys, more, bands = [], [], [], []
            for members in shingle_sets(batch.column(1), width):
                sizes.append(len(members))
                mixed = mix(members)
                keys.append(int(mixed.sum()))
                more.append(int(np.bitwise_xor.reduce(mixed * np.uint64(3) + members)) if len(members) else 0)
                bands.append(band_keys(signature(members)) if len(members) else np.empty(0, np.uint64))
            flat = np.concatenate([*bands, np.empty(0, np.uint64)]).view(np.int64)
            ends = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(keys, np.uint64).view(np.int64)),
                    pa.array(np.array(more, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                ["doc_id", "n_shingles", "key", "more", "bands"],
            )

    return sketch


def _sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            members = [s.tobytes() for s in shingle_sets(batch.column(batch.schema.get_field_index("text")), width)]
            kept = [batch.column(c) for c in ("doc_id", "cluster", "chunk", "chunks")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(members, pa.binary())], ["doc_id", "cluster", "chunk", "chunks", "members"]
            )

    return sets


def _links(similarity: Fraction):
    def links(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(m, np.uint64) for m in group["members"].to_pylist()]
        found = linked_pairs(group["doc_id"].to_pylist(), sets, similarity)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return links


def near_copies(docs: DataFrame, similarity: str = "0.8", width: int = 5) -> DataFrame:
    """Groups of documents linked by shingle sets of ``similarity`` or more.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable over links, the document's own
    included) and ``kept`` (true for that smallest one).

    A null text or one without words has no shingles and links with nothing.
    Rows that repeat an id count as versions of one document. A row without an
    id forms no link, has no component and is kept.
    """
    share = Fraction(similarity)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(
        texts.mapInArrow(
            _sketches(width), "doc_id long, n_shingles long, key long, more long, bands array<long>"
        ),
        "sketches",
    )
    worded = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    whole = ["n_shingles", "key", "more"]
    classes = stored(worded.groupBy(whole).agg(F.min("doc_id").alias("class_id")), "classes")

    buckets = worded.join(
        classes, F.col("doc_id") == F.col("class_id"), "left_semi"
    ).select("doc_id", F.explode("bands").alias("band"))
    leads = buckets.groupBy("band").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).where("lead < last")
    together = connected_components(
        buckets.join(leads, "band").select(F.col("doc_id").alias("a"), F.col("lead").alias("b"))
    )

    clusters = together.union(together.select("component", "component").distinct()).toDF("doc_id", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    placed = clusters.join(sizes, "cluster").withColumn("chunk", F.pmod(F.xxhash64("doc_id"), "chunks").cast("int"))
    sets = texts.join(placed, "doc_id").mapInArrow(
        _sets(width), "doc_id long, cluster long, chunk int, chunks int, members binary"
    )
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    pairs = (
        sets.withColumn("other", other)
        .where("chunks = 1 OR chunk <> other")
        .select("doc_id", "members", "cluster", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"))
    )
    links = pairs.groupBy("cluster", "i", "j").applyInArrow(_links(share), "a long, b long")
    components = connected_components(links)

    component = F.coalesce("component", "class_id", "doc_id")
    return (
        sketches.drop("bands")
        .join(classes, whole, "left")
        .join(components, F.col("class_id") == F.col("node"), "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
            F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
        )
    )


def without_near_copies(docs: DataFrame, similarity: str = "0.8", width: int = 5) -> DataFrame:
    """One document of each group of near copies, with all its columns: the one with the smallest id.

    Of rows that repeat an id, one stays, the first by its other columns. Rows without an id stay.
    """
    kept = near_copies(docs, similarity, width).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    others = [c for c in docs.columns if c != "doc_id"]
    first = docs.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*others)).alias("row"))
    return first.select("doc_id", "row.*").select(docs.columns).union(docs.where("doc_id IS NULL"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, similarity 0.8 or more."""
    return near_copies(read_table(spark, folder, "documents"), "0.8", 4)
