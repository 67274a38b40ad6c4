"""Child-pid lists: arrays in flight, compact JSON text on disk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHILDREN_TYPE = T.ArrayType(T.LongType())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def children_json(children) -> Column:
    """Array of pids as compact JSON text, ``[]`` for an empty list."""
    return F.to_json(_col(children))


def parse_children(text) -> Column:
    """JSON text of pids as ``array<bigint>`` in stored order; null stays null."""
    return F.from_json(_col(text), CHILDREN_TYPE)
