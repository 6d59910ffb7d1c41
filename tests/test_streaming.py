"""Streams over a small landing folder match the batch jobs, also across a restart."""

import datetime as dt
import json
import time

from fleetlake.operators import ingest
from fleetlake.plans.store import Store, add_batch, new_store, quarantine
from fleetlake.session import fresh_dir
from fleetlake.sources import sinks
from fleetlake.streaming.ingest import stream_ingest
from fleetlake.streaming.minutes import fast_minutes, stream_minutes
from fleetlake.streaming.status import stream_status
from tests.helpers import messages

T = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=dt.timezone.utc)


def _batch(seq0, n, start):
    rows = []
    for i in range(n):
        seq = seq0 + i
        t = start + dt.timedelta(seconds=7 * i)
        payload = {"device": f"d{seq % 3}", "lux": float(seq), "ip": "192.0.2.1", "rssi": -seq, "ts": t.timestamp() - (3600 if seq % 5 == 0 else 1)}
        value = json.dumps(payload) if seq % 9 else "{broken"
        rows.append((seq, "fleet/sensors", value, t))
    return rows


def _land(spark, landing, rows, name):
    messages(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{name}")


def test_stream_ingest_equals_batch_after_restart(spark):
    landing, folder, ckpt = fresh_dir(spark, "landing"), fresh_dir(spark, "store"), fresh_dir(spark, "c")
    first, second = _batch(1, 40, T), _batch(41, 40, T + dt.timedelta(minutes=10))
    _land(spark, landing, first, "a")
    stream_ingest(spark, landing + "/*", folder, ckpt)
    _land(spark, landing, second, "b")
    stream_ingest(spark, landing + "/*", folder, ckpt)
    stream_ingest(spark, landing + "/*", folder, ckpt)
    expected = ingest.to_readings(ingest.parse_messages(messages(spark, first + second)))
    cols = ["ingest_seq", "event_time", "device", "lux", "lag_s", "is_backfill"]
    got = sorted(tuple(r) for r in Store(spark, folder).readings.read().select(*cols).collect())
    assert got == sorted(tuple(r) for r in expected.select(*cols).collect())
    assert quarantine(Store(spark, folder)).count() == sum(1 for r in first + second if not r[2].startswith("{\""))


def test_a_repeated_batch_adds_only_what_is_missing(spark):
    store = new_store(spark)
    batch = messages(spark, _batch(1, 40, T))
    add_batch(store, batch.where("ingest_seq <= 25"), "stream-7")  # as far as it got before it broke off
    add_batch(store, batch, "stream-7")
    add_batch(store, batch, "stream-7")
    rows = store.readings.read().select("ingest_seq").collect() + quarantine(store).select("ingest_seq").collect()
    assert sorted(r.ingest_seq for r in rows) == list(range(1, 41))


def test_key_table_grows_its_buckets_with_the_fleet(spark):
    table = fresh_dir(spark, "k")

    def batch(ids, value):
        return spark.createDataFrame([(f"d{i}", value) for i in ids], "device string, v int")

    sinks.merge_by_key(batch(range(20), 1), table, bucket_rows=30)
    assert {r.bucket for r in spark.read.parquet(table).select("bucket").distinct().collect()} == {0}
    sinks.merge_by_key(batch(range(10, 90), 2), table, bucket_rows=30)
    buckets = spark.read.parquet(table).groupBy("bucket").count().collect()
    assert len(buckets) > 4 and max(r["count"] for r in buckets) <= 30
    before = set(spark.read.parquet(table).inputFiles())
    sinks.merge_by_key(batch([0], 3), table, bucket_rows=30)
    assert len({f.split("/")[-2] for f in before - set(spark.read.parquet(table).inputFiles())}) == 1
    assert {r.device: r.v for r in spark.read.parquet(table).collect()} == {"d0": 3} | {f"d{i}": 1 + (i >= 10) for i in range(1, 90)}


def _until(check, seconds=90):
    """The first true value of ``check()``; None if there is none in time."""
    end = time.time() + seconds
    while time.time() < end:
        try:
            if found := check():
                return found
        except Exception:  # nothing has been written yet
            pass
        time.sleep(0.5)
    return None


def test_stream_status_times_out_silent_devices(spark):
    landing = fresh_dir(spark, "landing")
    table, ckpt = fresh_dir(spark, "s"), fresh_dir(spark, "c")
    rows = [(1, "fleet/sensors", json.dumps({"device": "a", "ip": "192.0.2.7", "rssi": -40}), T),
            (2, "fleet/status", json.dumps({"device": "b", "online": True}), T + dt.timedelta(seconds=1))]
    _land(spark, landing, rows, "a")
    [q] = stream_status(spark, landing + "/*", table, ckpt, timeout_s=2, trigger="1 second")
    try:
        deadline = time.time() + 60
        seen_offline = False
        while time.time() < deadline and not seen_offline:
            time.sleep(1)
            try:
                states = {r.device: r.online for r in spark.read.parquet(table).collect()}
            except Exception:
                continue
            seen_offline = states == {"a": False, "b": False}
        assert seen_offline
        final = {r.device: (r.ip, r.rssi) for r in spark.read.parquet(table).collect()}
        assert final == {"a": ("192.0.2.7", -40.0), "b": (None, None)}
        # A device that comes back without an ip keeps the one it had.
        _land(spark, landing, [(3, "fleet/sensors", json.dumps({"device": "a"}), T + dt.timedelta(minutes=1))], "b")
        back = None
        while time.time() < deadline + 60 and back is None:
            time.sleep(0.5)
            try:
                back = spark.read.parquet(table).where("device = 'a' and last_seen > timestamp'2000-01-01' and online").first()
            except Exception:
                continue
        assert (back.ip, back.rssi) == ("192.0.2.7", -40.0)
    finally:
        q.stop()


def _sent(seq, received, sampled=None, **payload):
    """A sensor message received and sampled so many seconds after T."""
    stamp = {} if sampled is None else {"ts": T.timestamp() + sampled}
    return (seq, "fleet/sensors", json.dumps(payload | stamp), T + dt.timedelta(seconds=received))


def test_stream_minutes_takes_late_readings_for_fifteen_minutes(spark):
    landing, table, ckpt = fresh_dir(spark, "landing"), fresh_dir(spark, "m"), fresh_dir(spark, "c")
    _land(spark, landing, [_sent(1, 0, device="a", lux=10.0), _sent(2, 1200, device="a", lux=5.0)], "a")
    stream_minutes(spark, landing + "/*", table, ckpt, trigger=None, wait=True)
    late = [_sent(3, 1260, 1190, device="a", lux=7.0), _sent(4, 1260, 10, device="a", lux=90.0), _sent(5, 1260, 1205, device="a", lux=15.0)]
    _land(spark, landing, late, "b")
    stream_minutes(spark, landing + "/*", table, ckpt, trigger=None, wait=True)
    got = sorted((r.minute.replace(tzinfo=None), r.lux, r.n) for r in fast_minutes(spark, table).read().collect())
    start = T.replace(tzinfo=None)
    # The reading twenty minutes late no longer counts; the batch repair adds it to the stored tier.
    assert got == [(start, 10.0, 1), (start + dt.timedelta(minutes=19), 7.0, 1), (start + dt.timedelta(minutes=20), 10.0, 2)]
