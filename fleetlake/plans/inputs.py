"""Shared inputs of the jobs: parsed messages, readings and heartbeats from landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.functions.timefmt import as_timestamp, parse_instant
from fleetlake.operators import ingest
from fleetlake.session import configure, fresh_dir
from fleetlake.sources.tables import read_table, table_path


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when a scan yields fewer splits than cores.

    Parsing JSON is CPU-bound; a small table stored as one row group would
    otherwise be parsed by a single task.  Large inputs already have more
    splits than cores and are left as they are, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def parsed_messages(spark: SparkSession, tables_dir: str, since=None) -> DataFrame:
    """Landed messages classified by ``ingest.parse_messages``.

    ``since`` (an event-time lower bound) becomes an arrival-time filter that
    reaches the Parquet scan; rows it removes could not pass the event-time
    filter applied later.
    """
    configure(spark)
    messages = read_table(spark, tables_dir, "messages")
    if since is not None:
        messages = messages.filter(F.col("received_at") >= ingest.lag_lower_bound(as_timestamp(since)))
    return ingest.parse_messages(spread_small_scan(messages))


#: Folders of accepted messages by table and lower bound in event time.
_STORED: dict[tuple, dict[dt.datetime | None, str]] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    newest = max((st.getModificationTime() for st in fs.listStatus(hpath)), default=0)
    return int(summary.getLength()), int(summary.getFileCount()), int(newest)


def accepted_messages(spark: SparkSession, tables_dir: str, since: dt.datetime | None = None) -> DataFrame:
    """Accepted messages, parsed once and stored by event date under the work folder.

    With ``since`` only messages that can hold readings from then on are parsed
    and stored, so a report over a short window costs as much as its window;
    a copy stored before is used again if it covers the window.

    The first call in a session parses the landed messages and writes them as
    Parquet (the lineage ends there, so a lost executor never forces a
    re-parse); later calls for unchanged input read the stored table.
    Reports that branch over the same rows then re-scan narrow Parquet
    columns instead of parsing JSON again.  The re-serialised ``payload`` is
    left out: no report reads it, and the ingest job writes it with the
    readings.
    """
    from fleetlake.sources import sinks

    source = table_path(tables_dir, "messages")
    copies = _STORED.setdefault((spark.sparkContext.applicationId, source, _fingerprint(spark, source)), {})
    for start, path in copies.items():
        if (start is None or (since is not None and start <= since)) and sinks.exists(spark, path):
            return spark.read.parquet(path)
    path = fresh_dir(spark, "accepted")
    typed = ingest.to_accepted(parsed_messages(spark, tables_dir, since)).drop("payload")
    copies[since] = sinks.write_new(typed, path, "event_date")
    return spark.read.parquet(path)


READING_FIELDS = [c for c in ingest.READING_COLUMNS if c != "payload"]


def readings(spark: SparkSession, tables_dir: str, since: dt.datetime | None = None) -> DataFrame:
    """Readings of every accepted sensor-topic message (all reading columns but ``payload``).

    ``since`` keeps readings with ``event_time >= since``; messages that arrived
    too early for that are never parsed.
    """
    rows = accepted_messages(spark, tables_dir, since).filter(F.col("topic") != F.lit(config.STATUS_TOPIC))
    if since is not None:
        start = as_timestamp(since)
        rows = rows.filter((F.col("event_date") >= F.to_date(start)) & (F.col("event_time") >= start))
    return rows.select(*READING_FIELDS)


def readings_since_hours(spark: SparkSession, tables_dir: str, as_of, hours: float) -> DataFrame:
    return readings(spark, tables_dir, since=parse_instant(as_of) - dt.timedelta(hours=hours))


def heartbeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted message, any topic: arrival, device and the fields status keeps."""
    return accepted_messages(spark, tables_dir).select(
        "ingest_seq", "topic", "received_at", "device", "ip", "rssi", "cpu_temp"
    )


def spool_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spool lines as messages: trailing blanks stripped, blank lines skipped."""
    configure(spark)
    lines = read_table(spark, tables_dir, "spool_lines")
    cleaned = lines.withColumn("line", F.regexp_replace("line", "[ \\t\\r]+$", ""))
    return spread_small_scan(cleaned.filter(F.col("line") != "")).select(
        "file", "line_no", F.lit(config.SENSOR_TOPIC).alias("topic"), F.col("line").alias("value"),
        F.col("landed_at").alias("received_at"),
    )


def parsed_spool(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_messages(spool_messages(spark, tables_dir))


def spool_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of accepted spool lines, keyed by ``file`` and ``line_no``."""
    return ingest.to_readings(parsed_spool(spark, tables_dir), keys=("file", "line_no"))
