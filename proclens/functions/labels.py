"""Readable labels of the dashboard: CPU share, byte sizes and process names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from proclens.functions.columns import round_half_up

KIB = 1024
MIB = 1024 ** 2
GIB = 1024 ** 3


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _one_decimal(x: Column) -> Column:
    # Round halves away from zero first, then print: printf-style formatting
    # would round the binary value half-to-even.
    return F.format_string("%.1f", round_half_up(x, 1))


def cpu_label(cpu) -> Column:
    """CPU percent to one decimal with a ``%`` sign; null reads as 0."""
    return F.concat(_one_decimal(F.coalesce(_col(cpu).cast("double"), F.lit(0.0))), F.lit("%"))


def byte_label(nbytes) -> Column:
    """Bytes as ``B``, ``KB``, ``MB`` or ``GB`` (1024-based, one decimal, no TB).

    Null and zero read as ``0 B``; no thousands separators.
    """
    b = _col(nbytes)
    return (F.when(b.isNull() | (b == 0), F.lit("0 B"))
            .when(b < KIB, F.concat(b.cast("string"), F.lit(" B")))
            .when(b < MIB, F.concat(_one_decimal(b / KIB), F.lit(" KB")))
            .when(b < GIB, F.concat(_one_decimal(b / MIB), F.lit(" MB")))
            .otherwise(F.concat(_one_decimal(b / GIB), F.lit(" GB"))))


def proc_label(name, pid) -> Column:
    """``name (pid)``; null when the name is null."""
    return F.when(_col(name).isNotNull(),
                  F.concat(_col(name), F.lit(" ("), _col(pid).cast("string"), F.lit(")")))
