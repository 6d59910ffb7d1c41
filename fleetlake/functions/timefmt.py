"""Time helpers: bucketing on the UTC clock and labels in local wall time.

Sessions run in UTC (see ``fleetlake.session``); local labels shift the
instant by a fixed offset before formatting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake import config


def floor_to(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def local_time(ts: Column, offset_seconds: int = config.LOCAL_OFFSET_SECONDS) -> Column:
    """The local wall time of an instant, as a timestamp read in UTC."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(offset_seconds))


def local_label(ts: Column, pattern: str, offset_seconds: int = config.LOCAL_OFFSET_SECONDS) -> Column:
    """Format an instant as local wall time, e.g. ``'yyyy-MM-dd HH:mm'``."""
    return F.date_format(local_time(ts, offset_seconds), pattern)


def as_timestamp(value) -> Column:
    """A literal instant from ``'YYYY-MM-DD HH:MM:SS'`` text (UTC) or a timestamp column."""
    if isinstance(value, Column):
        return value
    return F.to_timestamp(F.lit(str(value)))


def minus_seconds(ts: Column, seconds) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(int(round(float(seconds) * 1_000_000))))


def parse_instant(value) -> dt.datetime:
    """An instant given as a datetime or as ``'YYYY-MM-DD HH:MM:SS'`` text."""
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def years_back(t: dt.datetime, years: int) -> dt.datetime:
    """The same calendar day ``years`` earlier; 29 February becomes 28 February."""
    try:
        return t.replace(year=t.year - years)
    except ValueError:
        return t.replace(year=t.year - years, day=28)
