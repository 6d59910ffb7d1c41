"""Message validation and reading construction.

``parse_messages`` classifies every landed message once; the other operators
derive readings, heartbeats and rejects from its output.  The whole path is a
narrow projection: no shuffle, no Python, so it runs at scan speed and works
unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.functions import jsonvalue as J

# Payload keys extracted from each accepted object.
_PAYLOAD_KEYS = ("device", "type", "ip", "ts", "online") + config.MEASURES
_FIELDS_TYPE = "struct<" + ",".join(f"{k}:variant" for k in _PAYLOAD_KEYS) + ">"

READING_COLUMNS = [
    "ingest_seq", "event_time", "device", "sensor_type", "lux", "rssi", "ip", "mem_free",
    "mem_used", "uptime", "counter", "cpu_usage", "cpu_temp", "temperature", "humidity",
    "pressure", "adc0_voltage", "adc1_voltage", "payload", "received_at", "ts", "lag_s",
    "is_backfill", "event_date",
]


def materialize(df: DataFrame, **exprs: Column) -> DataFrame:
    """Evaluate ``exprs`` once per row, as the output of a one-row generator.

    Catalyst pushes filters below projections by inlining the projected
    expressions, which would parse each message again for every filter on a
    parsed field.  A generator's output cannot be inlined, so filters stop
    above it and the parse runs exactly once.
    """
    packed = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))


def parse_messages(messages: DataFrame, text_col: str = "value") -> DataFrame:
    """Classify each message; accepted ones carry their parsed payload.

    Adds ``reason`` (null when accepted, else encoding, syntax, not_object or
    identity), ``accepted``, ``head`` (first 80 bytes of a reject), ``v`` (the
    parsed variant) and ``f`` (a struct of the payload keys as variants).
    """
    raw = F.col(text_col)
    staged = messages.withColumn("__text", raw.cast("string"))
    staged = staged.withColumn("__utf8", F.is_valid_utf8(F.col("__text")))
    text = F.col("__text")
    # Only messages holding a non-finite token pay for the rewrite.
    staged = staged.withColumn(
        "__fixed", F.when(F.col("__utf8") & J.has_non_finite(text), J.with_non_finite_fixed(text)).otherwise(text)
    )
    staged = materialize(staged, v=F.when(F.col("__utf8"), J.parse_strict(text, F.col("__fixed"))))
    staged = materialize(
        staged,
        __single=F.when(F.col("v").isNotNull(), J.is_single_value(F.col("__fixed"))),
        f=F.try_variant_get(F.col("v"), "$", _FIELDS_TYPE),
    )
    # Numeric names keep the text of the number: 1 and 1.0 are two devices.
    staged = staged.withColumnRenamed("f", "__f")
    named = F.col("__f")
    for key in ("device", "type"):
        number = J.is_json_number(F.col("__f")[key])
        named = F.when(number, named.withField(key, J.number_as_string(F.col("__fixed"), key))).otherwise(named)
    staged = materialize(staged, f=named).drop("__f")
    f = F.col("f")
    # A bare non-finite number is one valid JSON value, just not an object.
    bare_number = J.strip_ws(text).isin("NaN", "Infinity", "-Infinity")
    reason = (
        F.when(~F.col("__utf8"), F.lit("encoding"))
        .when(F.col("v").isNull() & bare_number, F.lit("not_object"))
        .when(F.col("v").isNull() | ~F.col("__single"), F.lit("syntax"))
        .when(f.isNull(), F.lit("not_object"))
        .when(J.is_container(f["device"]) | J.is_container(f["type"]), F.lit("identity"))
    )
    out = staged.withColumn("reason", reason)
    bin_value = raw if dict(messages.dtypes).get(text_col) == "binary" else raw.cast("binary")
    out = out.withColumn("accepted", F.col("reason").isNull()).withColumn(
        "head", F.when(F.col("reason").isNotNull(), F.substring(bin_value, 1, 80))
    )
    return out.drop("__text", "__utf8", "__fixed", "__single")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def rejects(parsed: DataFrame, keys=("ingest_seq", "topic", "received_at")) -> DataFrame:
    """Rejected messages with their head bytes and reason, for quarantine."""
    return parsed.filter(F.col("reason").isNotNull()).select(*keys, "reason", "head")


def device_name(f: Column) -> Column:
    """Device as sent; 'unknown' when missing or null."""
    return F.coalesce(J.text_or_null(f["device"]), F.lit("unknown"))


def sensor_type(f: Column) -> Column:
    return F.coalesce(J.text_or_null(f["type"]), F.lit("unknown"))


def ip_address(f: Column) -> Column:
    """A non-empty ip string as sent, else null."""
    ip = f["ip"]
    text = F.when(J.json_kind(ip) == "STR", F.try_variant_get(ip, "$", "string"))
    return F.when(text != "", text)


def route_topics(parsed: DataFrame, status_topic: str = config.STATUS_TOPIC) -> DataFrame:
    """Accepted messages with their routing: status-topic ones add no reading."""
    acc = accepted(parsed)
    return acc.select(
        "ingest_seq", "topic", device_name(F.col("f")).alias("device"),
        (F.col("topic") != F.lit(status_topic)).alias("adds_reading"),
        F.lit(True).alias("is_heartbeat"),
    )


def sensor_messages(parsed: DataFrame, status_topic: str = config.STATUS_TOPIC) -> DataFrame:
    return accepted(parsed).filter(F.col("topic") != F.lit(status_topic))


def clean_measures(df: DataFrame) -> DataFrame:
    """The thirteen measures as doubles; anything but a JSON number is null."""
    return df.select("*", *[J.number_or_null(F.col("f")[m]).alias(m) for m in config.MEASURES])


def normalize_identity(df: DataFrame) -> DataFrame:
    f = F.col("f")
    return df.select(
        "*", device_name(f).alias("device"), sensor_type(f).alias("sensor_type"), ip_address(f).alias("ip")
    )


def resolve_event_time(
    df: DataFrame, max_age_s: float = config.MAX_AGE_S, max_skew_s: float = config.MAX_SKEW_S
) -> DataFrame:
    """Event time is the payload ts when plausible, else the arrival second."""
    ts = J.number_or_null(F.col("f")["ts"])
    with_ts = df.withColumn("ts", ts)
    lag = F.unix_micros(F.col("received_at")) / F.lit(1_000_000.0) - F.col("ts")
    plausible = F.col("ts").isNotNull() & (lag > -float(max_skew_s)) & (lag < float(max_age_s))
    return with_ts.withColumn("lag_s", F.when(plausible, lag)).withColumn(
        "event_time",
        F.when(plausible, F.timestamp_seconds(F.floor(F.col("ts")))).otherwise(
            F.date_trunc("second", F.col("received_at"))
        ),
    )


def flag_backfill(df: DataFrame, threshold_s: float = config.BACKFILL_THRESHOLD_S) -> DataFrame:
    """Readings that arrived more than ``threshold_s`` after they were sampled."""
    return df.withColumn("is_backfill", F.coalesce(F.col("lag_s") > F.lit(float(threshold_s)), F.lit(False)))


def to_readings(
    parsed: DataFrame, status_topic: str = config.STATUS_TOPIC, keys=("ingest_seq",), **time_rules
) -> DataFrame:
    """Typed readings of accepted non-status messages, in the stored column order.

    ``keys`` name the columns identifying a source message; spool lines use
    ``file`` and ``line_no`` in place of ``ingest_seq``.
    """
    return _typed(sensor_messages(parsed, status_topic), keys, **time_rules)


def to_accepted(parsed: DataFrame, keys=("ingest_seq",), **time_rules) -> DataFrame:
    """Every accepted message, any topic, typed like a reading and tagged with its topic.

    Stored once, it serves readings (non-status rows) and heartbeats (all
    rows) without parsing the JSON again.
    """
    return _typed(accepted(parsed), (*keys, "topic"), **time_rules)


def classified(parsed: DataFrame, keys=("ingest_seq",), **time_rules) -> DataFrame:
    """Every message typed like a reading, with its topic, reject reason and head.

    One pass serves both the readings and the rejects of a batch ingest.
    """
    return _typed(parsed, (*keys, "topic", "reason", "head"), **time_rules)


def readings_of(typed: DataFrame, status_topic: str = config.STATUS_TOPIC, keys=("ingest_seq",)) -> DataFrame:
    rows = typed.filter(F.col("reason").isNull() & (F.col("topic") != F.lit(status_topic)))
    return rows.select(*keys, *[c for c in READING_COLUMNS if c not in keys and c != "ingest_seq"])


def rejects_of(typed: DataFrame, keys=("ingest_seq", "topic", "received_at")) -> DataFrame:
    return typed.filter(F.col("reason").isNotNull()).select(*keys, "reason", "head")


def _typed(sensor: DataFrame, keys, **time_rules) -> DataFrame:
    f = F.col("f")
    cols = [
        *[F.col(k) for k in keys], F.col("received_at"), F.col("f"),
        device_name(f).alias("device"), sensor_type(f).alias("sensor_type"), ip_address(f).alias("ip"),
        *[J.number_or_null(f[m]).alias(m) for m in config.MEASURES],
        F.to_json(F.col("v")).alias("payload"),
    ]
    readings = resolve_event_time(sensor.select(*cols), **time_rules)
    readings = flag_backfill(readings).withColumn("event_date", F.to_date(F.col("event_time")))
    columns = [c for c in READING_COLUMNS if c not in keys and c != "ingest_seq"]
    return readings.select(*keys, *columns)


def heartbeats(parsed: DataFrame) -> DataFrame:
    """Every accepted message, any topic: the input of device status."""
    f = F.col("f")
    return accepted(parsed).select(
        "ingest_seq", "topic", "received_at", device_name(f).alias("device"), ip_address(f).alias("ip"),
        J.number_or_null(f["rssi"]).alias("rssi"), J.number_or_null(f["cpu_temp"]).alias("cpu_temp"),
    )


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Rejects per UTC day, topic and reason."""
    return (
        parsed.filter(F.col("reason").isNotNull())
        .groupBy(F.to_date("received_at").alias("day"), "topic", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def lag_lower_bound(min_event_time: Column, max_skew_s: float = config.MAX_SKEW_S) -> Column:
    """An arrival-time bound implied by ``event_time >= min_event_time``.

    Event time never exceeds arrival by ``max_skew_s`` seconds (plus the
    floor to a second), so filtering arrivals on this bound first lets the
    scan skip files without changing the result.
    """
    return F.timestamp_micros(F.unix_micros(min_event_time) - F.lit(int((max_skew_s + 1) * 1_000_000)))


__all__ = [
    "parse_messages", "accepted", "rejects", "route_topics", "clean_measures", "normalize_identity",
    "resolve_event_time", "flag_backfill", "to_readings", "heartbeats", "reject_summary",
    "lag_lower_bound", "classified", "readings_of", "rejects_of", "to_accepted", "materialize",
]
