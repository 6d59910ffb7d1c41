"""Builders of small input tables for tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from fleetlake.sources.tables import SCHEMAS

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=UTC)


def messages(spark, rows):
    """rows: (ingest_seq, topic, value bytes|str|dict, received_at datetime)."""
    out = []
    for seq, topic, value, received in rows:
        if isinstance(value, dict):
            value = json.dumps(value)
        if isinstance(value, str):
            value = value.encode("utf-8")
        out.append((topic, bytearray(value) if value is not None else None, received, seq))
    return spark.createDataFrame(out, SCHEMAS["messages"])


def sensor(seq, payload, received, topic="fleet/sensors"):
    return (seq, topic, payload, received)


def readings_rows(spark, rows, extra_schema=""):
    """A minimal readings table: (ingest_seq, device, event_time, value columns...)."""
    schema = (
        "ingest_seq bigint, device string, event_time timestamp, sensor_type string, lux double, temperature double, "
        "rssi double, uptime double, counter double, mem_used double, cpu_usage double, cpu_temp double, "
        "humidity double, pressure double, adc0_voltage double, adc1_voltage double, is_backfill boolean, "
        "lag_s double, ts double, received_at timestamp"
    )
    return spark.createDataFrame(rows, schema)


def reading(seq, device, event_time, **values):
    cols = ["sensor_type", "lux", "temperature", "rssi", "uptime", "counter", "mem_used", "cpu_usage", "cpu_temp",
            "humidity", "pressure", "adc0_voltage", "adc1_voltage", "is_backfill", "lag_s", "ts", "received_at"]
    defaults = {"sensor_type": "sensor", "is_backfill": False, "received_at": event_time}
    defaults.update(values)
    return (seq, device, event_time, *[defaults.get(c) for c in cols])


def collect_dicts(df, order=None):
    if order:
        df = df.orderBy(*order)
    return [r.asDict() for r in df.collect()]


def col_list(df, name, order=None):
    if order:
        df = df.orderBy(*order)
    return [r[name] for r in df.select(name).collect()]


__all__ = ["messages", "sensor", "readings_rows", "reading", "collect_dicts", "col_list", "BASE", "F"]
