"""Near-duplicate embeddings: cells by spherical k-means, blocked cosines inside, one vector kept per group.

Equal vectors are compared once, as a class with a weight. Every class has a
home cell, the one of its nearest centre, and is a guest in each cell whose
border is so near that a similar vector may live behind it. Comparing the
residents of a cell with its residents and guests therefore finds every pair
exactly once from either side. Large cells are cut into blocks of bounded size,
which report counts and connecting links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proclens.llm.components import connected_components, spanning_links
from proclens.llm.tables import hashed_share, read_table, stored
from proclens.llm.vectors import comparable, packed, spherical_means, unit, unpacked

#: Centres are fitted on about this many vectors, chosen by hash; all vectors are then assigned.
SAMPLE = 10_000
#: Vectors for each centre, and most centres.
PER_CENTRE, MOST_CENTRES = 2_000, 256
#: Residents and other vectors that one block compares.
RESIDENTS, OTHERS = 256, 1_024


def _places(centres: np.ndarray, similarity: float):
    reach = sqrt(2 - 2 * similarity) + 1e-9
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = unit(unpacked(batch.column(3)))
            shared = min(vectors.shape[1], centres.shape[1])
            near = vectors[:, :shared] @ centres[:, :shared].T
            home = near.argmax(axis=1)
            gap = near.max(axis=1)[:, None] - near
            row, cell = np.nonzero(gap <= reach * apart[home])
            taken = batch.select([0, 1, 2]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(cell, pa.int32()), pa.array(home[row] == cell), packed(vectors[row])],
                ["id", "label", "weight", "cell", "resident", "vector"],
            )

    return place


def _compare(similarity: float):
    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        seeks = block["seeks"].to_numpy()
        ids, weights = block["id"].to_numpy(), block["weight"].to_numpy()
        vectors = unpacked(block["vector"].combine_chunks())
        linked = vectors[seeks] @ vectors[~seeks].T >= similarity
        linked &= ids[seeks][:, None] != ids[~seeks][None]
        counts = linked @ weights[~seeks]
        some = counts > 0
        links = spanning_links(linked, ids[seeks], ids[~seeks])
        none = np.zeros(len(links), np.int64)
        return pa.table(
            {
                "a": np.concatenate([ids[seeks][some], np.array([a for a, _ in links], np.int64)]),
                "b": np.concatenate([ids[seeks][some], np.array([b for _, b in links], np.int64)]),
                "n": np.concatenate([counts[some], none]),
            }
        )

    return compare


def _part(parts: str) -> Column:
    """The part of its cell that a vector belongs to."""
    return F.pmod(F.xxhash64("id"), parts).cast("int")


def _all_parts(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def similar_vectors(rows: DataFrame, similarity: float = 0.98) -> DataFrame:
    """Groups of vectors of one label linked by a cosine of ``similarity`` or more.

    ``rows`` has ``vec_id`` (long), ``embedding`` (numbers) and ``label``; other
    columns are ignored. Returns one row for each row of ``rows``: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable over links, its own included) and ``kept`` (true for that one).

    Rows without a label or an id, and vectors that are null, zero or hold null
    or non-finite components, link with nothing. Vectors of different length are
    compared as if the shorter one ended in zeros.
    """
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    usable = comparable("embedding") & F.exists("embedding", lambda x: x != 0)
    classes = stored(
        rows.where(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
        .select("id", "label", "weight", "embedding"),
        "vector_classes",
    )
    total = classes.count()
    sample = classes.where(hashed_share("id") * total < SAMPLE).select("embedding").toArrow()["embedding"]
    if not total or not len(sample):
        centres = np.ones((1, 1))
    else:
        centres = spherical_means(unit(unpacked(sample.combine_chunks())), min(MOST_CENTRES, 1 + total // PER_CENTRE))
    placed = stored(
        classes.mapInArrow(
            _places(centres, similarity),
            f"id long, label {classes.schema['label'].dataType.simpleString()}, weight long,"
            " cell int, resident boolean, vector array<double>",
        ),
        "vector_cells",
    )

    cells = placed.groupBy("label", "cell").agg(
        F.ceil(F.count_if("resident") / RESIDENTS).cast("int").alias("across"),
        F.ceil(F.count("*") / OTHERS).cast("int").alias("down"),
    )
    sized = placed.join(cells.where("across > 0"), ["label", "cell"])
    content = ["label", "cell", "id", "weight", "vector"]
    seekers = sized.where("resident").select(
        *content, F.lit(True).alias("seeks"), _part("across").alias("i"), _all_parts("down").alias("j")
    )
    others = sized.select(
        *content, F.lit(False).alias("seeks"), _all_parts("across").alias("i"), _part("down").alias("j")
    )
    found = stored(
        seekers.unionByName(others).groupBy("label", "cell", "i", "j").applyInArrow(_compare(similarity), "a long, b long, n long"),
        "vector_links",
    )
    counts = found.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    components = connected_components(found.where("n = 0").select("a", "b"))

    component = F.coalesce("component", "id", "vec_id")
    return (
        rows.join(classes, ["label", "embedding"], "left")
        .join(counts, "id", "left")
        .join(components, F.col("id") == F.col("node"), "left")
        .select(
            "vec_id",
            F.coalesce(F.coalesce("others", F.lit(0)) + F.col("weight") - 1, F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
        )
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, by a cosine of 0.98 or more within a label."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
