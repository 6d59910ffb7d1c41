"""The stored readings and minute tier: nightly maintenance, retention, and reports that read them.

One readings table holds live messages, bulk-loaded spool lines and host
samples by event date.  A store is a folder that outlives the job: each run
picks up where the last one, in whatever process, left off.
"""

from __future__ import annotations

import datetime as dt
import json
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake import config
from fleetlake.functions import numeric as N
from fleetlake.functions.timefmt import as_timestamp, floor_to, local_label, minus_seconds, parse_instant, years_back
from fleetlake.operators import hosts as host_ops
from fleetlake.operators import ingest, rollup, series
from fleetlake.operators.sequence import running_count, time_chunk
from fleetlake.plans import inputs
from fleetlake.session import configure, fresh_dir
from fleetlake.sources import sinks
from fleetlake.sources.catalog import DateTable
from fleetlake.sources.tables import SCHEMAS, read_table

#: ``arrival`` orders the readings of a device by when they arrived, and never changes: live
#: readings before spooled ones of the same moment, lines of a file by number.  ``loaded`` names
#: the load that added a row.
READINGS = (
    "source string, arrival struct<at: timestamp, spooled: int, ingest_seq: bigint, file: string, line_no: bigint>, "
    "ingest_seq bigint, file string, line_no bigint, topic string, event_time timestamp, device string, "
    "sensor_type string, ip string, " + ", ".join(f"{m} double" for m in config.MEASURES) + ", disk_free_mb bigint, "
    "disk_total_mb bigint, payload string, received_at timestamp, ts double, lag_s double, is_backfill boolean, "
    "reason string, head binary, loaded string"
)
#: Stands for every date in the list of dates whose minutes are out of date.
ALL = "all"
#: Files may land out of order: arrivals this long before the newest stored one are looked at again.
OVERLAP = dt.timedelta(hours=1)


class Store:
    """The tables under ``folder``: ``<name>_readings`` and ``<name>_minutes`` in the session's catalog.

    The readings table holds rejected messages too, as rows of another kind in folders of
    their own.  One job at a time may change a store.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        self.spark, self.folder = configure(spark), folder.rstrip("/")
        name = name or f"store_{zlib.crc32(self.folder.encode()):08x}"
        self.readings = DateTable(spark, f"{name}_readings", f"{self.folder}/readings", READINGS, kind="reading")
        self.minutes = DateTable(spark, f"{name}_minutes", f"{self.folder}/minutes", SCHEMAS["minute_history"])
        if self.readings.restored:
            # A run that broke off may have added readings to any date.
            self.readings.note(pending=ALL)

    def save(self) -> None:
        self.readings.save()
        self.minutes.save()


def new_store(spark: SparkSession) -> Store:
    """An empty store in a new folder of the work root."""
    return Store(spark, fresh_dir(spark, "store"))


def as_stored(rows: DataFrame, source: str) -> DataFrame:
    """``rows`` with every column of the readings table; those they lack are null.

    Rows with a ``reason`` are rejects, kept by the date they arrived.
    """
    for name, kind in (("ingest_seq", "bigint"), ("file", "string"), ("line_no", "bigint"), ("reason", "string")):
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast(kind))
    spooled = F.lit(int(source == "spool"))
    rows = rows.withColumn("source", F.lit(source)).withColumn(
        "arrival", F.struct(F.col("received_at").alias("at"), spooled.alias("spooled"), "ingest_seq", "file", "line_no")
    )
    return rows.select(
        *[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(READINGS)],
        F.when(F.col("reason").isNull(), "reading").otherwise("reject").alias("kind"),
        F.when(F.col("reason").isNull(), F.col("event_date")).otherwise(F.to_date("received_at")).alias("event_date"),
    )


def _unseen(store: Store, landed: DataFrame, source: str, keys) -> DataFrame:
    """Landed rows that no earlier load stored, also not one that broke off."""
    if not store.readings.dates():
        return landed
    stored = store.spark.table(store.readings.name).where(F.col("source") == source)
    newest = store.readings.facts().get(f"{source}_newest")
    if newest:
        since = F.col("received_at") >= as_timestamp(parse_instant(newest) - OVERLAP)
        landed, stored = landed.where(since), stored.where(since)
    return landed.join(stored.select(*keys), list(keys), "left_anti")


def _load(store: Store, landed: DataFrame, source: str, keys, typed) -> int:
    """Append what has landed and isn't stored yet; returns the number of readings added."""
    newest = landed.agg(F.max("received_at").cast("string")).first()[0]
    if newest is None:
        return 0
    facts = store.readings.facts()
    rows = as_stored(typed(_unseen(store, landed, source, keys)), source)
    if facts.get(f"{source}_newest") and facts.get("expired_before"):
        # Rows of an earlier load that have expired since aren't stored, but aren't new either.
        seen = F.col("received_at") <= as_timestamp(facts[f"{source}_newest"])
        rows = rows.where(~(seen & (F.col("event_time") < as_timestamp(facts["expired_before"]))))
    added = _add(store, rows)
    store.readings.note(**{f"{source}_newest": max(newest, facts.get(f"{source}_newest", ""))})
    return added


def _add(store: Store, rows: DataFrame, load: str | None = None) -> int:
    """Append stored rows; dates that gained readings wait for their minutes to be rolled up again."""
    waiting = store.readings.facts().get("pending", "")
    store.readings.note(pending=ALL)
    added = store.readings.add(rows, load)
    store.readings.note(pending=ALL if waiting == ALL else ",".join(sorted({*filter(None, waiting.split(",")), *added})))
    return sum(added.values())


def add_batch(store: Store, landed: DataFrame, load: str) -> int:
    """Add the readings of a batch of messages under the name ``load``.

    The same batch may come again after it broke off: messages stored under its name are skipped.
    """
    stored = store.spark.table(store.readings.name).where(F.col("loaded") == load)
    if not stored.isEmpty():
        landed = landed.join(stored.select("ingest_seq"), "ingest_seq", "left_anti")
    return _add(store, as_stored(_typed(("ingest_seq",))(landed), "live"), load)


def _typed(keys):
    """Readings and rejects of messages, from one parse."""

    def rows(landed: DataFrame) -> DataFrame:
        typed = ingest.classified(ingest.parse_messages(landed), keys=keys)
        return typed.where(F.col("reason").isNotNull() | (F.col("topic") != config.STATUS_TOPIC))

    return rows


def add_live(store: Store, tables_dir: str, until=None) -> int:
    """Add the readings of all messages that have landed, or of those that arrived before ``until``."""
    landed = inputs.spread_small_scan(read_table(store.spark, tables_dir, "messages"))
    if until is not None:
        landed = landed.where(F.col("received_at") < as_timestamp(until))
    return _load(store, landed, "live", ("ingest_seq",), _typed(("ingest_seq",)))


def add_spool(store: Store, tables_dir: str) -> int:
    """Add the readings of all spool files that have landed."""
    keys = ("file", "line_no")
    return _load(store, inputs.spool_messages(store.spark, tables_dir), "spool", keys, _typed(keys))


def add_hosts(store: Store, tables_dir: str) -> int:
    """Add host readings; usage needs a host's previous sample, so earlier samples are read as well."""
    metrics = host_ops.as_readings(host_ops.host_metrics(read_table(store.spark, tables_dir, "host_samples")))
    return _load(store, metrics, "host", ("device", "received_at"), lambda rows: rows)


def quarantine(store: Store) -> DataFrame:
    """Rejected messages and spool lines with the reason and their first 80 bytes."""
    rejects = store.spark.table(store.readings.name).where("kind = 'reject'")
    return rejects.select("source", "ingest_seq", "file", "line_no", "topic", "received_at", "reason", "head")


def import_minutes(store: Store, rows: DataFrame) -> None:
    """Fill an empty minute tier with rows stored elsewhere; a filled one stays as it is."""
    if not store.minutes.facts().get("imported"):
        store.minutes.replace(rollup.with_event_date(rows.select(*rollup.MINUTE_COLUMNS)), [])
        store.minutes.note(imported=True)


def upsert_minutes(minutes: DateTable, fresh: DataFrame, settled_before=None) -> list[str]:
    """Merge ``fresh`` minutes into a stored tier, rewriting only the dates they touch; returns these.

    A fresh row replaces the stored one of its device and minute, but before
    ``settled_before`` it only fills a gap.  Running it again changes nothing.
    """
    # Written once: the dates and the rows come from it, and so does a repeated task.
    path = sinks.write_new(rollup.with_event_date(fresh), fresh_dir(minutes.spark, "fresh-minutes"))
    fresh = minutes.spark.read.schema(f"{SCHEMAS['minute_history']}, event_date date").parquet(path)
    dates = sorted(str(r[0]) for r in fresh.select("event_date").distinct().collect())
    if dates:
        stored = minutes.read().where(F.col("event_date").cast("string").isin(dates))
        minutes.replace(rollup.with_event_date(rollup.merge_minutes(stored, fresh, settled_before)), dates)
    return dates


def refresh_minutes(store: Store, as_of) -> None:
    """Roll up again the dates that gained readings, and merge them into the minute tier.

    A minute from before the last expiry may have lost readings, so there the
    stored row stays if there is one.
    """
    as_of, facts = parse_instant(as_of), store.readings.facts()
    waiting = facts.get("pending", "")
    dates = store.readings.dates() if waiting == ALL else [d for d in waiting.split(",") if d]
    if not dates:
        return
    readings = store.readings.read().where(F.col("event_date").cast("string").isin(dates))
    upsert_minutes(store.minutes, rollup.rollup_minutes(readings, as_of), facts.get("expired_before"))
    # Minutes that aren't over yet keep their date waiting.
    store.readings.note(pending=",".join(d for d in dates if d >= as_of.date().isoformat()))


def expire(store: Store, as_of, keep_days: int = config.READINGS_KEEP_DAYS, keep_years: int = config.MINUTES_KEEP_YEARS) -> tuple[int, int]:
    """Expire both tiers; returns the numbers of deleted readings and minutes."""
    as_of = parse_instant(as_of)
    cutoff = as_of - dt.timedelta(days=keep_days)
    last = store.readings.facts().get("expired_before")
    if not last or parse_instant(last) < cutoff:
        store.readings.note(expired_before=cutoff)
    return (
        store.readings.expire("event_time", cutoff, keep_equal=True),
        store.minutes.expire("minute", years_back(as_of, keep_years), keep_equal=False),
    )


def run_nightly(spark: SparkSession, tables_dir: str, folder: str, as_of=config.REPORT_AS_OF, name: str | None = None) -> dict[str, int]:
    """Load every source, bring the minute tier up to date and expire both tiers.

    Everything that has landed is loaded; ``as_of`` says which minutes are over and which
    rows are too old.  A run that failed, or ran already, can be run again from any process:
    each step starts from what the store holds.  Returns what changed, and keeps it with the
    readings table as ``last_run``.
    """
    store = Store(spark, folder, name)
    added = {
        "added_live": add_live(store, tables_dir),
        "added_spool": add_spool(store, tables_dir),
        "added_host": add_hosts(store, tables_dir),
    }
    import_minutes(store, stored_minutes(spark, tables_dir))
    refresh_minutes(store, as_of)
    deleted_readings, deleted_minutes = expire(store, as_of)
    report = added | {"deleted_readings": deleted_readings, "deleted_minutes": deleted_minutes}
    store.readings.note(last_run=json.dumps(report | {"as_of": str(as_of)}))
    store.save()
    return report


def stored_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes stored by earlier runs; the newer table counts where both hold a device and minute."""
    recent, history = (
        read_table(configure(spark), tables_dir, name).dropDuplicates(["device", "minute"])
        for name in ("recent_minutes", "minute_history")
    )
    return rollup.merge_minutes(history, recent)


def nightly_maintenance(spark: SparkSession, tables_dir: str, as_of=config.REPORT_AS_OF) -> DataFrame:
    """The minute tier after a first nightly run over the landed tables."""
    folder = fresh_dir(spark, "store")
    run_nightly(spark, tables_dir, folder, as_of)
    return Store(spark, folder).minutes.read().select(*rollup.MINUTE_COLUMNS)


# --- retention as a daily job -------------------------------------------------------------


def retention_runs(spark: SparkSession, tables_dir: str, first_run="2026-03-02 00:00:00", runs: int = 16) -> DataFrame:
    """Daily runs that add new readings and expire old rows, with what each added, deleted and kept."""
    store, log = new_store(spark), []
    import_minutes(store, read_table(spark, tables_dir, "minute_history"))
    for day in range(runs):
        run_at = parse_instant(first_run) + dt.timedelta(days=day)
        added = add_live(store, tables_dir, run_at)
        gone_readings, gone_minutes = expire(store, run_at)
        log.append((str(run_at), added, gone_readings, store.readings.read().count(), gone_minutes, store.minutes.read().count()))
    counts = "added_readings bigint, deleted_readings bigint, kept_readings bigint, deleted_minutes bigint, kept_minutes bigint"
    return spark.createDataFrame(log, f"run_at string, {counts}").withColumn("run_at", F.col("run_at").cast("timestamp"))


def apply_retention_readings(spark: SparkSession, tables_dir: str, as_of=config.REPORT_AS_OF,
                             keep_days: int = config.READINGS_KEEP_DAYS) -> DataFrame:
    """Readings left after those older than ``keep_days`` expired; one exactly that old stays."""
    store = new_store(spark)
    add_live(store, tables_dir)
    store.readings.expire("event_time", parse_instant(as_of) - dt.timedelta(days=keep_days), keep_equal=True)
    return store.readings.read().select("ingest_seq", "device", "event_time", "event_date")


def apply_retention_minutes(spark: SparkSession, tables_dir: str, as_of=config.REPORT_AS_OF,
                            keep_years: int = config.MINUTES_KEEP_YEARS) -> DataFrame:
    """Stored minutes left after those of two calendar years ago and before expired."""
    store = stored_history(spark, tables_dir)
    store.minutes.expire("minute", years_back(parse_instant(as_of), keep_years), keep_equal=False)
    return store.minutes.read().select("device", "minute", "temperature", "n")


def stored_history(spark: SparkSession, tables_dir: str) -> Store:
    """A new store whose minute tier holds the minutes of earlier runs."""
    store = new_store(spark)
    import_minutes(store, read_table(spark, tables_dir, "minute_history").dropDuplicates(["device", "minute"]))
    return store


def compact_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table rewritten into few files per date, sorted by device and time."""
    store = new_store(spark)
    add_live(store, tables_dir)
    store.readings.compact(("device", "event_time"))
    return store.readings.read().select("ingest_seq", "device", "event_time", "lux", "temperature", "event_date")


# --- reports over the store ---------------------------------------------------------------


def history(store: Store, fields=config.SERIES_FIELDS, hours_list=(24, 48, 720), as_of=config.REPORT_AS_OF) -> DataFrame:
    """History requests for every device: readings up to 48 hours, the minute tier beyond.

    All fields of a request come from one pass over the dates inside its window.
    """
    for field in fields:
        series.check_field(field)
    out = None
    for hours in map(series.clamp_hours, hours_list):
        since = minus_seconds(as_timestamp(as_of), hours * 3600)
        if hours <= series.RAW_TIER_MAX_HOURS:
            rows = store.readings.read().filter((F.col("event_date") >= F.to_date(since)) & (F.col("event_time") >= since))
            bucket = floor_to(F.col("event_time"), 300 if hours <= 24 else 3600)
        else:
            rows = store.minutes.read().filter((F.col("event_date") >= F.to_date(since)) & (F.col("minute") > since))
            bucket = floor_to(F.col("minute"), 3600)
        means = rows.groupBy("device", bucket.alias("bucket")).agg(*[p for f in fields for p in N.mean_parts(F.col(f), f)])
        values = F.array(*[F.struct(F.lit(f).alias("field"), N.mean_from_parts(f, 2).alias("v")) for f in fields])
        part = means.select(
            F.lit(hours).cast("int").alias("hours"), "device", local_label(F.col("bucket"), "yyyy-MM-dd HH:mm").alias("t"),
            F.inline(values),
        ).filter(F.col("v").isNotNull()).select("hours", "field", "device", "t", "v")
        out = part if out is None else out.unionByName(part)
    return out


def history_from_store(spark: SparkSession, tables_dir: str, as_of=config.REPORT_AS_OF) -> DataFrame:
    """History of every outdoor field from the store that a nightly run leaves."""
    folder = fresh_dir(spark, "store")
    run_nightly(spark, tables_dir, folder, as_of)
    return history(Store(spark, folder), as_of=as_of)


def host_health(readings: DataFrame, hosts: DataFrame, default_mb: int = 8192) -> DataFrame:
    """Temperature, load, memory and free disk per host and day, from stored readings."""
    rows = readings.filter((F.col("sensor_type") == "system") & F.col("source").isin("live", "host"))
    daily = rows.groupBy("device", F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"), F.max("cpu_temp").alias("max_cpu_temp"), *N.mean_parts(F.col("cpu_usage"), "usage"),
        F.max("mem_used").alias("mem_used"), F.min("disk_free_mb").alias("min_disk_free_mb"),
    )
    joined = daily.join(hosts.select("device", "total_mb"), "device", "left")
    return joined.select(
        "device", "day", "samples", "max_cpu_temp", N.mean_from_parts("usage", 1).alias("mean_cpu_usage"),
        series.percent_of(F.col("mem_used"), series.effective_total(F.col("total_mb"), default_mb)).alias("peak_memory_pct"),
        "min_disk_free_mb",
    )


def host_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health of every host, live readings and counter samples together."""
    store = new_store(spark)
    add_live(store, tables_dir)
    add_hosts(store, tables_dir)
    return host_health(store.readings.read(), read_table(spark, tables_dir, "hosts"))


def arrival_numbers(readings: DataFrame) -> DataFrame:
    """Each reading's place in the arrival order of its device, from 1."""
    origin = F.when(F.col("source") == "spool", F.concat("file", F.lit(":"), F.col("line_no").cast("string")))
    rows = readings.select(
        "source", F.coalesce(origin, F.col("ingest_seq").cast("string")).alias("origin"), "device", "received_at", "arrival",
        F.lit(True).alias("one"), time_chunk(F.col("received_at")).alias("chunk"),
    )
    numbered = running_count(rows, "device", ["arrival"], "one", "chunk", "arrival_no")
    return numbered.select("source", "origin", "device", "received_at", "arrival_no")


def spool_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival order of live and spooled readings, from the order value stored with each."""
    store = new_store(spark)
    add_live(store, tables_dir)
    add_spool(store, tables_dir)
    return arrival_numbers(store.readings.read())
