"""Read-only reports over a folder of landed tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; keyword
arguments carry the report parameters, defaulting to the fleet settings in
``fleetlake.config``.  Nothing is collected: the caller decides how to write
or show the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.operators import air as air_ops
from fleetlake.operators import climate
from fleetlake.operators import decode as dec
from fleetlake.operators import diagnostics as diag
from fleetlake.operators import forecast as fc
from fleetlake.operators import hosts as host_ops
from fleetlake.operators import ingest
from fleetlake.operators import latest as latest_ops
from fleetlake.operators import photos as photo_ops
from fleetlake.operators import rollup
from fleetlake.operators import series
from fleetlake.operators import status as status_ops
from fleetlake.plans import inputs
from fleetlake.session import configure
from fleetlake.sources.tables import read_table

AS_OF = config.REPORT_AS_OF
SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what a report returns, kept beside the reports as ``sql/<name>.sql``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    df = read_table(spark, tables_dir, name)
    # Decoding frames and counters is CPU-bound per row.
    return inputs.spread_small_scan(df) if name in ("frames", "host_samples") else df


# --- message validation -------------------------------------------------------------------


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its acceptance flag and, for rejects, the first 80 bytes."""
    parsed = inputs.parsed_messages(spark, tables_dir)
    return parsed.select("ingest_seq", "topic", "received_at", "accepted", "head")


def route_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages with whether they add a reading; every one is a heartbeat."""
    return ingest.route_topics(inputs.parsed_messages(spark, tables_dir))


def clean_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen measures of accepted sensor messages; only JSON numbers survive."""
    return inputs.readings(spark, tables_dir).select("ingest_seq", *config.MEASURES)


def normalize_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.readings(spark, tables_dir).select("ingest_seq", "device", "sensor_type", "ip")


def resolve_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.readings(spark, tables_dir).select("ingest_seq", "received_at", "ts", "event_time", "lag_s")


def flag_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.readings(spark, tables_dir).select("ingest_seq", "device", "lag_s", "is_backfill")


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per UTC day, topic and reason."""
    return ingest.reject_summary(inputs.parsed_messages(spark, tables_dir))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live and spool readings in one table, with their source and origin."""
    merged = diag.union_sources(inputs.readings(spark, tables_dir), inputs.spool_readings(spark, tables_dir))
    return merged.select(
        "source", "origin", "device", "sensor_type", "event_time", "received_at", "lux", "temperature", "humidity",
        "pressure", "counter", "ts", "is_backfill",
    )


def dedupe_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = diag.dedupe_replays(inputs.readings(spark, tables_dir))
    return kept.select("ingest_seq", "device", "ts", "counter", "event_time", "lux", "temperature")


# --- liveness and latest values -----------------------------------------------------------


def device_status_view(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return status_ops.device_status(inputs.heartbeats(spark, tables_dir), as_of)


def mark_offline(spark: SparkSession, tables_dir: str, as_of="2026-03-05 12:00:00",
                 timeout_s: float = config.OFFLINE_TIMEOUT_S) -> DataFrame:
    """Online flags at ``as_of`` from arrivals up to then."""
    status = status_ops.device_status(inputs.heartbeats(spark, tables_dir), as_of, timeout_s)
    return status.select("device", "last_seen", "online")


def list_devices(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return status_ops.list_devices(device_status_view(spark, tables_dir, as_of))


def latest_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = latest_ops.latest_per_device(inputs.readings(spark, tables_dir))
    return latest.select(
        "device", "ingest_seq", "event_time", "sensor_type", "lux", "temperature", "humidity", "pressure", "rssi",
        "cpu_temp", "ip", "received_at",
    )


def latest_reading(spark: SparkSession, tables_dir: str, device: str = "out-0000000", require: str = "pressure") -> DataFrame:
    row = latest_ops.latest_reading(inputs.readings(spark, tables_dir), device, require)
    return row.select("ingest_seq", "device", "event_time", "pressure", "temperature", "received_at")


def current_snapshot(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    latest = latest_ops.latest_per_device(inputs.readings(spark, tables_dir))
    status = device_status_view(spark, tables_dir, as_of)
    snap = latest_ops.current_snapshot(latest, status)
    return snap.select(
        "device", "ingest_seq", "event_time", "lux", "temperature", "humidity", "pressure", "rssi", "cpu_temp",
        "online", "last_seen",
    )


def presence_intervals(spark: SparkSession, tables_dir: str, timeout_s: float = config.OFFLINE_TIMEOUT_S) -> DataFrame:
    return status_ops.presence_intervals(inputs.heartbeats(spark, tables_dir), timeout_s)


def active_devices_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.active_devices_hourly(inputs.heartbeats(spark, tables_dir))


# --- minute tier and series ---------------------------------------------------------------


def rollup_minutes(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Completed-minute means of all history."""
    return rollup.rollup_minutes(inputs.readings(spark, tables_dir), as_of)


def select_series(spark: SparkSession, tables_dir: str, device: str = "out-0000000", field: str = "lux",
                  hours: float = 24, as_of=AS_OF) -> DataFrame:
    rows = inputs.readings_since_hours(spark, tables_dir, as_of, hours)
    return series.select_series(rows, device, field, hours, as_of)


def raw_series(spark: SparkSession, tables_dir: str, field: str = "lux", hours: float = 24, as_of=AS_OF) -> DataFrame:
    rows = inputs.readings_since_hours(spark, tables_dir, as_of, hours)
    return series.raw_series(rows, series.check_field(field), hours, as_of)


def rollup_series(spark: SparkSession, tables_dir: str, field: str = "temperature", hours: float = 720,
                  as_of=AS_OF, weighted: bool = False) -> DataFrame:
    minutes = _table(spark, tables_dir, "minute_history")
    return series.rollup_series(minutes, series.check_field(field), hours, as_of, weighted)


def weighted_hourly_series(spark: SparkSession, tables_dir: str, field: str = "temperature", hours: float = 720,
                           as_of=AS_OF) -> DataFrame:
    return rollup_series(spark, tables_dir, field, hours, as_of, weighted=True)


def tiered_series(spark: SparkSession, tables_dir: str, field: str = "temperature",
                  hours_list=(1, 24, 48, 49, 720), as_of=AS_OF) -> DataFrame:
    """One history request per entry of ``hours_list``, stacked with its ``hours``."""
    minutes = _table(spark, tables_dir, "minute_history")
    raw_hours = [series.clamp_hours(h) for h in hours_list if series.clamp_hours(h) <= series.RAW_TIER_MAX_HOURS]
    rows = inputs.readings_since_hours(spark, tables_dir, as_of, max(raw_hours)) if raw_hours else None
    parts = [series.tiered_series(rows, minutes, field, h, as_of) for h in hours_list]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def clock_series(spark: SparkSession, tables_dir: str, field: str = "rssi", as_of=AS_OF) -> DataFrame:
    rows = inputs.readings_since_hours(spark, tables_dir, as_of, 24)
    return series.clock_series(rows, field, as_of)


def limit_series(spark: SparkSession, tables_dir: str, field: str = "rssi", limit: int = 100, as_of=AS_OF) -> DataFrame:
    clock = clock_series(spark, tables_dir, field, as_of)
    return series.limit_series(clock, limit).select(
        "device", F.col("position").cast("int").alias("position"), "label", "value", "first_ts"
    )


def host_series(spark: SparkSession, tables_dir: str, field: str = "mem_used", limit: int = 288, as_of=AS_OF) -> DataFrame:
    rows = inputs.readings_since_hours(spark, tables_dir, as_of, 24)
    return series.host_series(rows, _table(spark, tables_dir, "hosts"), as_of, field, limit)


def memory_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.memory_percent(_table(spark, tables_dir, "minute_history"), _table(spark, tables_dir, "hosts"))


def densify_series(spark: SparkSession, tables_dir: str, field: str = "temperature", as_of=AS_OF) -> DataFrame:
    rows = inputs.readings_since_hours(spark, tables_dir, as_of, 24)
    return series.densify_series(rows, field, as_of)


def export_series_view(spark: SparkSession, tables_dir: str, field: str = "temperature", as_of=AS_OF) -> DataFrame:
    return series.export_series(tiered_series(spark, tables_dir, field, (24,), as_of))


def series_extremes(spark: SparkSession, tables_dir: str, field: str = "temperature", as_of=AS_OF) -> DataFrame:
    return series.series_extremes(raw_series(spark, tables_dir, field, 24, as_of))


def hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.hourly_stats(inputs.readings(spark, tables_dir))


# --- diagnostics --------------------------------------------------------------------------


def detect_reboots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.detect_reboots(inputs.readings(spark, tables_dir))


def detect_gaps(spark: SparkSession, tables_dir: str, min_gap_s: float = 30) -> DataFrame:
    return diag.detect_gaps(inputs.readings(spark, tables_dir), min_gap_s)


def delivery_loss(spark: SparkSession, tables_dir: str, period_s: int = 2) -> DataFrame:
    return diag.delivery_loss(inputs.readings(spark, tables_dir), period_s)


def device_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.device_inventory(inputs.readings(spark, tables_dir))


def link_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.link_health_report(inputs.readings(spark, tables_dir))


def outage_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silence of an outdoor node: restart or lost link, and what became of its samples."""
    readings = inputs.readings(spark, tables_dir).unionByName(inputs.spool_readings(spark, tables_dir), allowMissingColumns=True)
    return diag.outage_causes(presence_intervals(spark, tables_dir), readings)


def backfill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.backfill_report(inputs.readings(spark, tables_dir))


def ingest_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.ingest_lag_quantiles(inputs.readings(spark, tables_dir))


def top_talkers(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    return diag.top_talkers(inputs.readings(spark, tables_dir), top)


# --- frames and hosts ---------------------------------------------------------------------


def decode_light(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dec.decode_light(_table(spark, tables_dir, "frames"))


def decode_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dec.decode_climate(_table(spark, tables_dir, "frames"))


def decode_voltage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dec.decode_voltage(_table(spark, tables_dir, "frames"))


def decode_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dec.decode_pressure(_table(spark, tables_dir, "frames"), _table(spark, tables_dir, "calibration"))


def assemble_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = dec.decoded_samples(_table(spark, tables_dir, "frames"), _table(spark, tables_dir, "calibration"))
    return dec.assemble_readings(decoded)


def convert_device_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dec.convert_device_clock(_table(spark, tables_dir, "frames"))


def host_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_ops.host_gauges(_table(spark, tables_dir, "host_samples"))


def cpu_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_ops.cpu_usage(_table(spark, tables_dir, "host_samples"))


# --- forecasts, air, photos ---------------------------------------------------------------


def latest_forecast(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return fc.latest_forecast(_table(spark, tables_dir, "forecasts"), as_of)


def forecast_summary(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return fc.forecast_summary(_table(spark, tables_dir, "forecasts"), as_of)


def forecast_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.forecast_hourly(_table(spark, tables_dir, "forecasts"))


def forecast_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.forecast_daily(_table(spark, tables_dir, "forecasts"))


def align_forecast_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.align_forecast_hour(_table(spark, tables_dir, "forecasts"))


def day_curve(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return fc.day_curve(_table(spark, tables_dir, "forecasts"), as_of)


def enrich_conditions(spark: SparkSession, tables_dir: str, heat_c: float = 30.0, rain_mm: float = 0.1) -> DataFrame:
    return fc.enrich_conditions(_table(spark, tables_dir, "forecasts"), heat_c, rain_mm)


def label_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.label_weather(_table(spark, tables_dir, "forecasts"), _table(spark, tables_dir, "weather_codes"))


def high_vs_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.high_vs_outlook(_table(spark, tables_dir, "forecasts"))


def precipitation_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.precipitation_outlook(_table(spark, tables_dir, "forecasts"))


def moon_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    phases = fc.moon_phase(_table(spark, tables_dir, "forecasts"))
    return phases.select("site", "fetched_at", "age_days", "lit", "waxing", "days_to_full", "days_to_new")


def air_quality_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return air_ops.air_quality_index(_table(spark, tables_dir, "air_samples"), _table(spark, tables_dir, "aqi_breakpoints"))


def catalog_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return photo_ops.catalog_photos(_table(spark, tables_dir, "photo_files"))


def daytime_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return photo_ops.daytime_filter(catalog_photos(spark, tables_dir))


def photo_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return photo_ops.photo_coverage(daytime_filter(spark, tables_dir))


def timelapse_reel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each camera's time-lapse film at an even pace."""
    return photo_ops.timelapse_reel(daytime_filter(spark, tables_dir))


def read_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and block sizes of every archived fetch (the storing job is ``maintenance.read_forecasts_job``)."""
    return fc.read_forecasts(_table(spark, tables_dir, "forecasts"))


# --- sites and climate --------------------------------------------------------------------


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived temperature forecasts against what nodes at the site measured."""
    tables = [_table(spark, tables_dir, name) for name in ("forecasts", "recent_minutes", "placements")]
    return climate.forecast_accuracy(*tables)


def calibrate_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections for each node's sensors from the weather service at its site."""
    tables = [_table(spark, tables_dir, name) for name in ("forecasts", "recent_minutes", "placements")]
    return climate.calibrate_nodes(*tables)


def growth_diary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daytime images of each camera and day beside the weather at its site."""
    minutes, placements = (_table(spark, tables_dir, name) for name in ("recent_minutes", "placements"))
    return climate.growth_diary(daytime_filter(spark, tables_dir), minutes, placements)


def monthly_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly temperatures per device from all stored minutes, newer ones first where both tables hold one."""
    recent, history = (_table(spark, tables_dir, name) for name in ("recent_minutes", "minute_history"))
    return climate.monthly_climate(rollup.merge_minutes(history, recent))
