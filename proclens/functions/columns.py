"""Numeric and time expressions.

Times are fractional epoch seconds (double). The hour key and the time of day
are computed arithmetically from the epoch value, so they are UTC whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves away from zero.

    Scaling first and rounding to an integer rounds the double that the
    scaled value actually is, which is what SQL engines that round doubles
    natively do; rounding at a decimal scale would round the shortest decimal
    text of the double instead and disagree on values such as 2.675.
    """
    scale = 10 ** digits
    return F.round(_col(c) * scale) / scale


def hour_floor(ts) -> Column:
    """Epoch seconds of the start of the UTC hour holding ``ts``."""
    return F.floor(_col(ts) / 3600) * 3600


def utc_day(ts) -> Column:
    """UTC date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(ts) / 86400).cast("int"))


def hour_key(ts) -> Column:
    """UTC hour of an epoch-seconds value as ``yyyy-MM-ddTHH``."""
    ts = _col(ts)
    day = utc_day(ts)
    hour = F.pmod(F.floor(ts / 3600), F.lit(24))
    return F.concat(day.cast("string"), F.lit("T"), F.lpad(hour.cast("string"), 2, "0"))


def time_of_day(ts) -> Column:
    """UTC time of day of an epoch-seconds value as ``HH:mm:ss``."""
    secs = F.pmod(F.floor(_col(ts)), F.lit(86400))
    return F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                           (F.pmod(secs, F.lit(3600)) / 60).cast("int"),
                           F.pmod(secs, F.lit(60)).cast("int"))


def epoch_to_timestamp(ts) -> Column:
    """Epoch seconds as a timestamp, at the nearest microsecond."""
    return F.timestamp_micros(F.round(_col(ts) * 1_000_000).cast("long"))
