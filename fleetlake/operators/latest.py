"""Latest-value lookups over readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_device(readings: DataFrame, by: str = "arrival") -> DataFrame:
    """The whole reading that arrived last per device (or the newest sample with ``by='event_time'``).

    ``row_number() = 1`` plans as a per-partition group limit before the
    shuffle, so only one candidate per device and input partition moves.
    """
    if by == "arrival":
        order = [F.col("ingest_seq").desc()]
    elif by == "event_time":
        order = [F.col("event_time").desc(), F.col("ingest_seq").desc()]
    else:
        raise ValueError(f"unknown ordering {by!r}")
    w = Window.partitionBy("device").orderBy(*order)
    return readings.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def latest_reading(readings: DataFrame, device: str, require: str | None = None) -> DataFrame:
    """The newest reading of one device, optionally the newest carrying ``require``."""
    rows = readings.filter(F.col("device") == F.lit(device))
    if require is not None:
        rows = rows.filter(F.col(require).isNotNull())
    return rows.orderBy(F.col("ingest_seq").desc()).limit(1)


def current_snapshot(latest: DataFrame, status: DataFrame) -> DataFrame:
    """Latest reading beside the online flag and last-seen time, by device."""
    return latest.join(status.select("device", "online", "last_seen"), on="device", how="full_outer")
