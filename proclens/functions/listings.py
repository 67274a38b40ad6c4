"""Parsers for captured probe text.

A working-directory listing holds lines such as ``p<pid>``, ``fcwd`` and
``n<path>``; an open-file listing holds a header line and one line per open
file. Lines end in ``\\n``, sometimes ``\\r\\n``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINE_BREAK = r"\r?\n"
#: Eight fields, parted by spaces, and the rest of the line.
_NINTH_FIELD = r"(?s)^ *(?:[^ ]+ +){8}([^ ].*)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cwd_from_listing(text) -> Column:
    """The path of the first ``n`` line whose remainder is neither empty nor ``/``.

    Null when no line qualifies or the text is null or empty. The path is
    kept byte for byte.
    """
    lines = F.split(_col(text), _LINE_BREAK)
    paths = F.filter(lines, lambda ln: ln.startswith("n") & (F.length(ln) > 1) & (ln != "n/"))
    return F.substring(F.get(paths, 0), 2, 1 << 30)


def fd_count(text) -> Column:
    """Open files in an open-file listing: non-empty lines less the header.

    Null when the text is null or has no non-empty line.
    """
    lines = F.split(_col(text), _LINE_BREAK)
    n = F.size(F.filter(lines, lambda ln: ln != ""))
    return F.when(n > 0, (n - 1).cast("long"))


def open_file_names(text) -> Column:
    """One entry per open file of an open-file listing: its ``NAME``, the ninth field, which
    runs to the end of the line. Lines with fewer fields are left out; null for a null text."""
    lines = F.filter(F.split(_col(text), _LINE_BREAK), lambda ln: ln != "")
    files = F.filter(lines, lambda ln, i: (i > 0) & ln.rlike(_NINTH_FIELD))
    return F.transform(files, lambda ln: F.regexp_extract(ln, _NINTH_FIELD, 1))
