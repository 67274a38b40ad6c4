"""Exact top-k search by a Voronoi join: pivots, bounds from summaries, and only the rows that can matter.

Every vector belongs to the cell of its nearest pivot. A cell is summed up by
the distances of its members closest to the pivot. For a group of queries,
those distances bound the k-th best score from below, and the distance of any
vector from its pivot bounds its score from above. A vector is sent to a group
only if the second bound reaches the first; the group then ranks what it gets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proclens.llm.shingles import mix
from proclens.llm.tables import hashed_share, read_table, stored
from proclens.llm.vectors import comparable, packed, unpacked

#: Pivots are chosen from about this many vectors, by hash.
SAMPLE = 5_000
#: Vectors for each pivot, and most pivots.
PER_PIVOT, MOST_PIVOTS = 2_000, 256
#: Queries and vectors that one block compares.
QUERIES, CANDIDATES = 1_024, 8_192
#: Components are scaled by this before they are rounded down.
SCALE = 64


def scaled(matrix: np.ndarray) -> np.ndarray:
    """Whole-numbered vectors; their inner products are exact up to 2^53."""
    return np.floor(matrix * SCALE)


def spread_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` distinct vectors far from each other, each the farthest from those before."""
    pivots = vectors[:1]
    distance = np.linalg.norm(vectors - pivots[0], axis=1)
    while len(pivots) < count and distance.max() > 0:
        pivots = np.concatenate([pivots, vectors[distance.argmax()][None]])
        distance = np.minimum(distance, np.linalg.norm(vectors - pivots[-1], axis=1))
    return pivots


def least_distances(
    pivots: np.ndarray, queries: dict[int, tuple[float, float]], nearest: list[tuple[int, float]], top: int
) -> np.ndarray:
    """For the queries of a cell (row) and the members of a cell (column): the least distance from the
    pivot at which a member can be among the ``top`` answers. It is infinite in rows of cells without queries.

    ``queries`` holds, for each cell with queries, their largest distance from
    the pivot and their largest length; ``nearest`` lists (cell, distance) of the
    members closest to their pivots, more than ``top`` of each cell if it has them.

    With pivots p and r, a query q of cell p and a member x of cell r at distance
    d, the product q.x lies within |q - p||r| + |q|d of p.r.
    """
    least = np.full((len(pivots), len(pivots)), np.inf)
    products, lengths = pivots @ pivots.T, np.linalg.norm(pivots, axis=1)
    cells = np.array([c for c, _ in nearest], int)
    distances = np.array([d for _, d in nearest])
    for cell, (radius, length) in queries.items():
        sure = np.sort(products[cell, cells] - radius * lengths[cells] - length * distances)[::-1]
        # One of the members may be the query itself, which is no answer to it.
        worst = sure[top] if len(sure) > top else -np.inf
        rounding = 1e-6 * (1 + abs(worst)) if np.isfinite(worst) else 0
        least[cell] = (worst - rounding - products[cell] - radius * lengths) / max(length, 1e-300)
    return least


def query_groups(pivots: np.ndarray, queries: dict[int, int]) -> list[list[int]]:
    """Cells whose queries are answered together: neighbours share a group, a large cell has several of its own."""
    groups: list[list[int]] = [[]]
    size, left, at = 0, dict(queries), next(iter(queries), 0)
    while left:
        at = min(left, key=lambda c: float(np.linalg.norm(pivots[c] - pivots[at])))
        count = left.pop(at)
        if groups[-1] and size + count > QUERIES:
            groups.append([])
            size = 0
        size += count
        groups[-1].append(at)
        groups += [[at] for _ in range((count - 1) // QUERIES)]
    return groups


def _assign(pivots: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = scaled(unpacked(batch.column(2), pivots.shape[1]))
            squares = (vectors**2).sum(axis=1)
            cell = ((pivots**2).sum(axis=1) - 2 * vectors @ pivots.T).argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(cell, pa.int32()),
                    pa.array(np.linalg.norm(vectors - pivots[cell], axis=1)),
                    pa.array(np.sqrt(squares)),
                    packed(vectors),
                ],
                ["vec_id", "asks", "cell", "distance", "length", "vector"],
            )

    return assign


def _send(groups: list[list[int]], least: np.ndarray, slices: int):
    needed_from = np.array([least[g].min(axis=0, initial=np.inf) for g in groups])
    homes = {cell: [k for k, g in enumerate(groups) if cell in g] for g in groups for cell in g}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, asks, cell, distance = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(4))
            member, to = np.nonzero(distance[:, None] >= needed_from[:, cell].T)
            query = np.flatnonzero(asks)
            spot = (mix(ids.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)
            own = np.array([homes[cell[q]][spot[q] % len(homes[cell[q]])] for q in query], int)
            row = np.concatenate([member, np.repeat(query, slices)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([to, np.repeat(own, slices)]), pa.int32()),
                    pa.array(np.concatenate([spot[member] % slices, np.tile(np.arange(slices), len(query))]), pa.int32()),
                    pa.array(np.arange(len(row)) >= len(member)),
                    *batch.select([0, 5]).take(pa.array(row)).columns,
                ],
                ["group", "slice", "asks", "vec_id", "vector"],
            )

    return send


def _rank(top: int):
    def rank(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        asks, ids = block["asks"].to_numpy(), block["vec_id"].to_numpy()
        vectors = unpacked(block["vector"].combine_chunks())
        known, others = ids[~asks], vectors[~asks]
        order = np.argsort(known, kind="stable")
        known, others = known[order], others[order]
        found = []
        for query, scores in zip(ids[asks], vectors[asks] @ others.T, strict=True):
            other = np.flatnonzero(known != query)
            mine = scores[other]
            if len(mine) > top:
                good = mine >= np.partition(mine, len(mine) - top)[len(mine) - top]
                other, mine = other[good], mine[good]
            best = np.argsort(-mine, kind="stable")[:top]
            found.append((np.full(len(best), query), known[other[best]], mine[best].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return rank


def nearest_vectors(rows: DataFrame, asks: Column, top: int = 20) -> DataFrame:
    """The ``top`` highest inner products of each query with all other rows, exactly.

    ``rows`` has ``vec_id`` (long) and ``embedding`` (numbers); ``asks`` marks the
    queries. Components count as floor(64 x). Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; equal scores go to the smaller id, and a
    query with fewer other rows gets all of them. Rows without an id and vectors
    that are null or hold null or non-finite components take no part. Rows that
    repeat an id answer one by one, but never a query of that same id. Vectors
    of different length are compared as if the shorter one ended in zeros.
    """
    rows = rows.where(comparable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), asks.alias("asks"), "embedding"
    )
    total, width = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample = rows.where(hashed_share("vec_id") * total < SAMPLE).select("embedding").toArrow()["embedding"]
    start = scaled(unpacked(sample.combine_chunks(), width or 1)) if len(sample) else np.zeros((1, width or 1))
    pivots = spread_pivots(start, min(MOST_PIVOTS, 1 + total // PER_PIVOT))
    placed = stored(
        rows.mapInArrow(
            _assign(pivots),
            "vec_id long, asks boolean, cell int, distance double, length double, vector array<double>",
        ),
        "vector_cells",
    )

    queries = placed.where("asks").groupBy("cell").agg(F.max("distance"), F.max("length"), F.count("*")).collect()
    closest = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = placed.select("cell", "distance").withColumn("n", closest).where(F.col("n") <= top + 1).collect()
    least = least_distances(pivots, {q[0]: (q[1], q[2]) for q in queries}, [(n[0], n[1]) for n in nearest], top)
    groups = query_groups(pivots, {q[0]: q[3] for q in queries})

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        placed.mapInArrow(
            _send(groups, least, 1 + total // CANDIDATES),
            "group int, slice int, asks boolean, vec_id long, vector array<double>",
        )
        .groupBy("group", "slice")
        .applyInArrow(_rank(top), "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, its 20 best matches among all others."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
