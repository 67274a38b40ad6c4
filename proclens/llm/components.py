"""Connected components of a graph that only ever exists as a distributed edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proclens.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that reaches a smaller one.

    ``links`` has the long columns ``a`` and ``b`` in any direction, repeats and
    self-links included. Returns ``node``, ``component``; the smallest node of a
    component, and so a node without links, has no row of its own. An empty
    table gives an empty result.

    Large-star and small-star steps alternate until the edges form one star per
    component. A step only moves edges, so their number never grows, and a node
    with very many neighbours is aggregated before the shuffle and joined back
    by a plain equi-join, which adaptive execution splits. Each pass is cut off
    by a reliable checkpoint.
    """
    checkpoint_root(links.sparkSession)
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
    edges = ordered.distinct().checkpoint()
    before = None
    while True:
        # Large star: each neighbour above a node moves to the node's smallest neighbour.
        both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        edges = (
            edges.join(least.withColumnRenamed("v", "u"), "u").select("v", F.col("m").alias("u")).distinct()
        )
        # Small star: the neighbours below a node, and the node itself, move to the smallest of them.
        least = edges.groupBy("v").agg(F.min("u").alias("m"))
        edges = (
            edges.join(least, "v")
            .select(F.when(F.col("u") == F.col("m"), F.col("v")).otherwise(F.col("u")).alias("v"), F.col("m").alias("u"))
            .distinct()
            .checkpoint()
        )
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "u")), F.count_distinct("v")).first()
        if state == before and state[0] == state[2]:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("component"))
        before = state


def spanning_links(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever the true cells of a matrix connect, one per node at most.

    ``rows`` and ``columns`` name the nodes; the same node may stand on both sides.
    """
    out = []
    open_rows, open_columns = linked.any(axis=1), linked.any(axis=0)
    for start in np.flatnonzero(open_rows):
        if not open_rows[start]:
            continue
        open_rows[start], queue = False, [start]
        while queue:
            row = queue.pop()
            reached = np.flatnonzero(linked[row] & open_columns)
            open_columns[reached] = False
            for column in reached:
                out.append((int(rows[row]), int(columns[column])))
                further = np.flatnonzero(linked[:, column] & open_rows)
                open_rows[further] = False
                out.extend((int(rows[r]), int(columns[column])) for r in further)
                queue.extend(further.tolist())
    return [(a, b) for a, b in out if a != b]
