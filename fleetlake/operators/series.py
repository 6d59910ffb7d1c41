"""Time-bucketed series for charts and the history endpoint.

All means are exact and rounded half away from zero (``fleetlake.functions.numeric``).
Buckets are aligned to the UTC clock; labels show local wall time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.functions import numeric as N
from fleetlake.functions.timefmt import as_timestamp, floor_to, local_label, minus_seconds

MAX_HOURS = 9600
RAW_TIER_MAX_HOURS = 48
SERIES_LIMIT_CAP = 500


def check_field(field: str, allowed=config.SERIES_FIELDS) -> str:
    if field not in allowed:
        raise ValueError(f"field {field!r} is not one of {', '.join(allowed)}")
    return field


def clamp_hours(hours) -> int:
    """Hours of history to serve: an integer clamped to 1..9600; anything else means 24."""
    if isinstance(hours, bool):
        return 24
    if isinstance(hours, int):
        value = hours
    elif isinstance(hours, str) and re.fullmatch(r"[+-]?[0-9]+", hours.strip()):
        value = int(hours.strip())
    else:
        return 24
    return max(1, min(MAX_HOURS, value))


def _since(as_of, hours: float):
    return minus_seconds(as_timestamp(as_of), hours * 3600)


def select_series(readings: DataFrame, device: str, field: str, hours: float, as_of) -> DataFrame:
    """One device's non-null values of ``field`` from ``as_of - hours`` on (no upper bound)."""
    check_field(field)
    rows = readings.filter(
        (F.col("device") == F.lit(device)) & F.col(field).isNotNull() & (F.col("event_time") >= _since(as_of, hours))
    )
    return rows.select("ingest_seq", "event_time", F.col(field).alias("value"))


def bucket_means(
    readings: DataFrame, field: str, hours: float, as_of, bucket_seconds: int, digits: int = 2, keep_time: bool = False
) -> DataFrame:
    """Dated buckets of ``bucket_seconds`` with the exact rounded mean of ``field``."""
    rows = readings.filter(F.col(field).isNotNull() & (F.col("event_time") >= _since(as_of, hours)))
    rows = rows.withColumn("bucket", floor_to(F.col("event_time"), bucket_seconds))
    agg = rows.groupBy("device", "bucket").agg(*N.mean_parts(F.col(field), "v"))
    out = agg.select("device", "bucket", N.mean_from_parts("v", digits).alias("v"))
    out = out.withColumn("t", local_label(F.col("bucket"), "yyyy-MM-dd HH:mm"))
    return out.select("device", "bucket", "t", "v") if keep_time else out.select("device", "t", "v")


def raw_series(readings: DataFrame, field: str, hours: float, as_of, bucket_seconds: int = 300) -> DataFrame:
    """Dated means per device from raw readings; empty buckets are absent."""
    return bucket_means(readings, field, hours, as_of, bucket_seconds)


def rollup_series(minutes: DataFrame, field: str, hours: float, as_of, weighted: bool = False) -> DataFrame:
    """Hourly means from the minute tier.

    The default mean gives every stored minute the same weight, whatever its
    row count; ``weighted=True`` weights each minute by ``n``.
    """
    rows = minutes.filter(F.col(field).isNotNull() & (F.col("minute") > _since(as_of, hours)))
    rows = rows.withColumn("bucket", F.date_trunc("hour", F.col("minute")))
    parts = (
        N.weighted_mean_parts(F.col(field), F.col("n"), "v") if weighted else N.mean_parts(F.col(field), "v")
    )
    agg = rows.groupBy("device", "bucket").agg(*parts)
    return agg.select(
        "device", local_label(F.col("bucket"), "yyyy-MM-dd HH:00").alias("t"), N.mean_from_parts("v", 2).alias("v")
    )


def tiered_series(readings: DataFrame, minutes: DataFrame, field: str, hours, as_of) -> DataFrame:
    """The history endpoint: raw buckets up to 48 h, minute-tier hours beyond; never mixed."""
    check_field(field)
    h = clamp_hours(hours)
    if h <= RAW_TIER_MAX_HOURS:
        bucket = 300 if h <= 24 else 3600
        out = bucket_means(readings, field, h, as_of, bucket)
    else:
        out = rollup_series(minutes, field, h, as_of)
    return out.select(F.lit(h).cast("int").alias("hours"), "device", "t", "v")


def clock_series(
    readings: DataFrame, field: str, as_of, hours: float = 24, digits: int = 1, keep_nulls: bool = False
) -> DataFrame:
    """Five-minute buckets keyed by local ``HH:MM`` alone; the same slot of two days merges."""
    check_field(field, config.MEASURES)
    rows = readings.filter(F.col("event_time") >= _since(as_of, hours))
    if not keep_nulls:
        rows = rows.filter(F.col(field).isNotNull())
    rows = rows.withColumn("label", local_label(floor_to(F.col("event_time"), 300), "HH:mm"))
    agg = rows.groupBy("device", "label").agg(*N.mean_parts(F.col(field), "v"), F.min("event_time").alias("first_ts"))
    return agg.select("device", "label", N.mean_from_parts("v", digits).alias("value"), "first_ts")


def limit_series(series: DataFrame, limit: int = 288, cap: int = SERIES_LIMIT_CAP) -> DataFrame:
    """Keep each device's oldest ``min(limit, cap)`` buckets by real time, never by label."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    keep = min(limit, cap)
    w = Window.partitionBy("device").orderBy(F.col("first_ts").asc(), F.col("label").asc())
    ranked = series.withColumn("position", F.row_number().over(w))
    return ranked.filter(F.col("position") <= keep)


def percent_of(value, total) -> object:
    """``round(value / total * 100, 1)`` half away from zero, in exact decimals where they have room."""
    exact = value.try_cast("decimal(30,6)") * F.lit(100) / total.cast("decimal(20,0)")
    return F.coalesce(F.round(exact, 1).cast("double"), F.round(value / total * 100, 1))


def effective_total(total_mb, default_mb: int = 8192):
    return F.coalesce(F.when(total_mb != 0, total_mb), F.lit(default_mb)).cast("bigint")


def memory_percent(minutes: DataFrame, hosts: DataFrame, prefix: str = "hub-", default_mb: int = 8192) -> DataFrame:
    """Host memory use from the minute tier as a percentage of installed memory."""
    rows = minutes.filter(F.col("device").startswith(prefix)).select("device", "minute", "mem_used")
    joined = rows.join(hosts.select("device", F.col("total_mb").alias("__total")), on="device", how="left")
    total = effective_total(F.col("__total"), default_mb)
    return joined.select(
        "device", "minute", "mem_used", total.alias("total_mb"), percent_of(F.col("mem_used"), total).alias("mem_pct")
    )


def host_series(
    readings: DataFrame, hosts: DataFrame, as_of, field: str = "mem_used", limit: int = 288, default_mb: int = 8192
) -> DataFrame:
    """Host metric per host for the last day; memory becomes a percentage; oldest buckets kept."""
    rows = readings.filter(F.col("sensor_type") == "system")
    series = clock_series(rows, field, as_of, keep_nulls=True)
    if field == "mem_used":
        joined = series.join(hosts.select("device", F.col("total_mb").alias("__total")), on="device", how="left")
        series = joined.select(
            "device", "label", percent_of(F.col("value"), effective_total(F.col("__total"), default_mb)).alias("value"),
            "first_ts",
        )
    return limit_series(series, limit).select("device", "label", "value", "first_ts")


def densify_series(readings: DataFrame, field: str, as_of, hours: int = 24, step_seconds: int = 300) -> DataFrame:
    """Each device's buckets on a fixed axis; empty buckets stay null, nothing is interpolated."""
    series = bucket_means(readings, field, hours, as_of, step_seconds, keep_time=True)
    end = as_timestamp(as_of)
    start = minus_seconds(end, hours * 3600)
    last = minus_seconds(end, step_seconds)
    devices = series.select("device").distinct()
    axis = devices.select(
        "device",
        F.explode(F.sequence(start, last, F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(step_seconds)))).alias("t"),
    )
    joined = axis.join(
        series.select("device", F.col("bucket").alias("t"), "v"), on=["device", "t"], how="left"
    )
    return joined.select("device", "t", F.unix_seconds("t").alias("epoch_s"), "v")


def export_series(series: DataFrame) -> DataFrame:
    """One JSON array of ``{"t", "v"}`` points per device, ascending ``t``, nulls written."""
    points = F.sort_array(F.collect_list(F.struct("t", "v")))
    return series.groupBy("device").agg(F.to_json(points, {"ignoreNullFields": "false"}).alias("json"))


def series_extremes(series: DataFrame) -> DataFrame:
    """Low and high of each device's curve and the earliest label where each occurs."""
    agg = series.filter(F.col("v").isNotNull()).groupBy("device").agg(
        F.min(F.struct("v", "t")).alias("lo"), F.min(F.struct((-F.col("v")).alias("nv"), "t")).alias("hi")
    )
    return agg.select(
        "device", F.col("lo.v").alias("min_v"), F.col("lo.t").alias("t_min"), (-F.col("hi.nv")).alias("max_v"),
        F.col("hi.t").alias("t_max"),
    )


def hourly_stats(readings: DataFrame, fields=("lux", "temperature", "humidity", "pressure", "rssi")) -> DataFrame:
    """Hourly mean, minimum and maximum per device and measure; nulls skipped."""
    long = readings.select(
        "device", F.date_trunc("hour", "event_time").alias("hour"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value")) for f in fields])).alias("m"),
    ).select("device", "hour", "m.field", "m.value").filter(F.col("value").isNotNull())
    fixed = F.col("value").try_cast("decimal(28,8)")
    exact = F.when(fixed.cast("double") == F.col("value"), fixed)
    agg = long.groupBy("device", "field", "hour").agg(
        F.count("value").alias("n"), F.try_sum(exact).alias("__dec"), F.count(exact).alias("__k"),
        F.avg("value").alias("__f"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )
    # The exact decimal sum divided once in floating point.
    exact_mean = F.col("__dec").cast("double") / F.col("n")
    mean = F.when((F.col("__k") == F.col("n")) & F.col("__dec").isNotNull(), exact_mean).otherwise(F.col("__f"))
    return agg.select("device", "field", "hour", "n", mean.alias("avg_value"), "min_value", "max_value")
