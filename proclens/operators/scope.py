"""Scoping filters: trailing window, user selector, one process.

Every dashboard question looks at the samples newer than ``as_of - window``
(strictly, with no upper bound, so rows stamped after ``as_of`` by a clock
running ahead still count), optionally narrowed to one account or to all
system accounts. The filters are plain predicates on stored columns, so they
reach the Parquet scan as pushed filters; on an hour-partitioned store the
window also prunes whole hour folders.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proclens.sources.store import dedupe_samples

#: Default time the reports are computed for: 2026-03-10T00:00:00Z.
DEFAULT_AS_OF = 1773100800.0
#: Default trailing window of the dashboard, in seconds.
DEFAULT_WINDOW = 300
#: Window presets of the dashboard selector, in seconds (1m to 7d).
WINDOW_PRESETS = (60, 300, 900, 3600, 21600, 43200, 86400, 259200, 604800)
#: Selector value that stands for every system account (names starting with ``_``).
SYSTEM_USERS = "__system"


def hour_of(epoch: float) -> str:
    """UTC hour key ``yyyy-MM-ddTHH`` of an epoch value, for partition pruning."""
    return datetime.fromtimestamp(epoch, tz=timezone.utc).strftime("%Y-%m-%dT%H")


def epoch_of(hour: str) -> float:
    """Epoch value at which an hour key begins."""
    return datetime.strptime(hour + "+0000", "%Y-%m-%dT%H%z").timestamp()


def trailing_window(m: DataFrame, as_of: float = DEFAULT_AS_OF,
                    window: float = DEFAULT_WINDOW) -> DataFrame:
    """Rows with ``ts > as_of - window``; rows after ``as_of`` are kept."""
    cutoff = float(as_of) - float(window)
    out = m.where(F.col("ts") > F.lit(cutoff))
    if "hour" in m.columns:
        # The hour of a row never precedes the hour of the cutoff, so this only
        # lets the scan skip folders; it never drops a row the ts filter keeps.
        # Rows of a table without hour folders have none and stay.
        out = out.where(F.col("hour").isNull() | (F.col("hour") >= F.lit(hour_of(cutoff))))
    return out


def kept_since(rows: DataFrame, cutoff: float | None) -> DataFrame:
    """Rows with ``ts >= cutoff`` of a table split by ``hour``; all rows without a cutoff."""
    if cutoff is None:
        return rows
    return rows.where((F.col("ts") >= F.lit(float(cutoff))) & (F.col("hour") >= F.lit(hour_of(cutoff))))


def retention_cutoff(as_of: float, days: float, moving: bool = False) -> Callable[[], float | None]:
    """A function that tells the oldest time to keep: ``days`` before ``as_of``, none for 0 days.

    With ``moving``, ``as_of`` is the time of this call and goes on with the clock, for jobs that
    run for weeks. Retention never depends on the newest sample, which a fast clock may have put ahead.
    """
    started = time.time()

    def cutoff() -> float | None:
        passed = time.time() - started if moving else 0.0
        return as_of + passed - days * 86400 if days else None
    return cutoff


def user_predicate(user: str | None) -> Column | None:
    """The selector's predicate on ``user_name``; None when it keeps everyone.

    None or ``''`` keeps all rows, ``__system`` keeps names starting with an
    underscore, any other value matches exactly (case, spaces and accents
    count). A null ``user_name`` matches no non-empty value.
    """
    if user is None or user == "":
        return None
    if user == SYSTEM_USERS:
        return F.col("user_name").startswith("_")
    return F.col("user_name") == F.lit(user)


def filter_user(m: DataFrame, user: str | None = None) -> DataFrame:
    """Keep one account, all system accounts, or everyone."""
    pred = user_predicate(user)
    return m if pred is None else m.where(pred)


def filter_pid(m: DataFrame, host: str, pid: int) -> DataFrame:
    """Every sample of one process id on one host, whatever its time."""
    return m.where((F.col("host") == F.lit(host)) & (F.col("pid") == F.lit(int(pid))))


def scope(m: DataFrame, as_of: float = DEFAULT_AS_OF, window: float = DEFAULT_WINDOW,
          user: str | None = None, dedupe: bool = True) -> DataFrame:
    """The rows a dashboard question looks at: window, then user, then one row
    per ``(host, ts, pid)``.

    ``dedupe=False`` skips the de-duplication for callers whose aggregates
    (max, min, distinct counts, last values) do not change under exact copies.
    """
    out = filter_user(trailing_window(m, as_of, window), user)
    return dedupe_samples(out) if dedupe else out
