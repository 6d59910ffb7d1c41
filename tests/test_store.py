"""The stored readings and minute tier across runs."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from fleetlake.plans import inputs, reports, store
from fleetlake.session import fresh_dir
from tests.helpers import messages


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def nightly(spark, small_tables):
    folder = fresh_dir(spark, "store")
    return folder, store.run_nightly(spark, small_tables, folder)


def test_second_nightly_run_changes_nothing(spark, small_tables, nightly):
    folder, report = nightly
    minutes = _rows(store.Store(spark, folder).minutes.read())
    readings = store.Store(spark, folder).readings.read().count()
    assert report["added_live"] and report["added_spool"] and report["added_host"]
    assert set(store.run_nightly(spark, small_tables, folder).values()) == {0}
    assert store.Store(spark, folder).readings.read().count() == readings
    assert _rows(store.Store(spark, folder).minutes.read()) == minutes


def test_another_process_continues_the_store(spark, small_tables, nightly):
    folder, _ = nightly
    job = (
        "import sys; from fleetlake.session import local_session; from fleetlake.plans import store; "
        "spark = local_session('second', cores='2', shuffle_partitions=4); "
        "print('changed', sum(store.run_nightly(spark, *sys.argv[1:]).values())); "
        "print('minutes', store.Store(spark, sys.argv[2]).minutes.read().count())"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", job, small_tables, folder], cwd=root, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.split() == ["changed", "0", "minutes", str(store.Store(spark, folder).minutes.read().count())]


def test_a_message_that_lands_after_the_report_moment_is_loaded(spark, small_tables, tmp_path_factory):
    tables = tmp_path_factory.mktemp("late")
    for name in os.listdir(small_tables):
        os.symlink(os.path.join(small_tables, name), tables / name)
    (tables / "messages.parquet").unlink()
    arrived = dt.datetime(2026, 3, 9, 0, 0, 5, tzinfo=dt.timezone.utc)
    payload = {"device": "late", "type": "system", "temperature": 4.0, "ts": arrived.timestamp() - 15}
    late = messages(spark, [(10**12, "fleet/sensors", payload, arrived)])
    landed = store.read_table(spark, small_tables, "messages").where("received_at >= '2026-03-08 12:00:00'")
    landed.unionByName(late).write.parquet(str(tables / "messages.parquet"))
    tables = str(tables)
    folder = fresh_dir(spark, "store")
    store.run_nightly(spark, tables, folder)
    found = {
        "minutes": store.Store(spark, folder).minutes.read(),
        "history": store.history(store.Store(spark, folder), fields=("temperature",), hours_list=(24,)),
        "retention": store.apply_retention_readings(spark, tables),
        "compaction": store.compact_partitions(spark, tables),
        "hosts": store.host_health_report(spark, tables),
        "order": store.spool_arrival_order(spark, tables),
    }
    assert {name: rows.where("device = 'late'").count() for name, rows in found.items()} == dict.fromkeys(found, 1)


def test_a_load_that_broke_off_is_completed_without_repeating_rows(spark, small_tables):
    new = store.new_store(spark)
    landed = store.read_table(spark, small_tables, "messages")
    # Half of the rows were stored, but nothing was noted about them.
    half = store._typed(("ingest_seq",))(landed.where("ingest_seq % 2 = 0"))
    new.readings.add(store.as_stored(half, "live"))
    store.add_live(new, small_tables)
    ids = [r.ingest_seq for r in new.readings.read().select("ingest_seq").collect()]
    assert sorted(ids) == sorted(r.ingest_seq for r in inputs.readings(spark, small_tables).select("ingest_seq").collect())


def test_messages_that_land_out_of_order_are_added_once(spark, tmp_path):
    start = dt.datetime(2026, 3, 8, 12, tzinfo=dt.timezone.utc)

    def land(rows, mode):
        sent = [(n, "fleet/sensors", {"device": "a", "lux": n}, start + dt.timedelta(minutes=minute)) for n, minute in rows]
        messages(spark, sent).write.mode(mode).parquet(str(tmp_path / "messages.parquet"))

    new = store.new_store(spark)
    land([(1, 0), (2, 30)], "overwrite")
    assert store.add_live(new, str(tmp_path)) == 2
    land([(3, 10), (4, 40)], "append")
    assert store.add_live(new, str(tmp_path)) == 2
    assert sorted(r.ingest_seq for r in new.readings.read().collect()) == [1, 2, 3, 4]


def test_rejects_are_quarantined(spark, small_tables, nightly):
    live = store.quarantine(store.Store(spark, nightly[0])).filter("source = 'live'")
    expected = inputs.parsed_messages(spark, small_tables).filter("not accepted")
    columns = ["ingest_seq", "topic", "received_at", "reason", "head"]
    assert _rows(live.select(*columns)) == _rows(expected.select(*columns))


def test_daily_runs_end_like_one_run(spark, small_tables):
    folder = fresh_dir(spark, "store")
    for as_of in ("2026-03-05 07:31:20", "2026-03-09 00:00:00"):
        store.run_nightly(spark, small_tables, folder, as_of)
    once = fresh_dir(spark, "store")
    store.run_nightly(spark, small_tables, once)
    assert _rows(store.Store(spark, folder).minutes.read()) == _rows(store.Store(spark, once).minutes.read())


def test_history_reads_only_dates_in_its_window(spark, nightly):
    out = store.history(store.Store(spark, nightly[0]), fields=("temperature",), hours_list=(24,))
    files = out.inputFiles()
    assert all("event_date=2026-03-08" in f or "event_date=2026-03-09" in f for f in files)
    with pytest.raises(ValueError):
        store.history(store.Store(spark, nightly[0]), fields=("payload",))


def test_history_equals_series_of_stored_readings(spark, nightly):
    stored = store.Store(spark, nightly[0]).readings.read()
    expected = store.series.tiered_series(stored, None, "lux", 48, reports.AS_OF).select("device", "t", "v")
    out = store.history(store.Store(spark, nightly[0]), fields=("lux",), hours_list=(48,)).select("device", "t", "v")
    assert _rows(out) == _rows(expected)


def test_retention_log_adds_up(spark, small_tables):
    log = [r.asDict() for r in store.retention_runs(spark, small_tables, "2026-03-08 12:00:00", 3).orderBy("run_at").collect()]
    kept = 0
    for run in log:
        kept += run["added_readings"] - run["deleted_readings"]
        assert run["kept_readings"] == kept
    live = inputs.readings(spark, small_tables)
    assert log[-1]["kept_readings"] == live.filter("event_time >= '2026-03-02 12:00:00'").count()


def test_arrival_numbers_follow_arrival(spark, small_tables):
    rows = store.spool_arrival_order(spark, small_tables).collect()
    by_device = {}
    for r in rows:
        origin = (r.origin.rsplit(":", 1)[0], int(r.origin.rsplit(":", 1)[1])) if r.source == "spool" else ("", int(r.origin))
        by_device.setdefault(r.device, []).append(((r.received_at, r.source == "spool", origin), r.arrival_no))
    for found in by_device.values():
        assert [n for _, n in sorted(found)] == list(range(1, len(found) + 1))


def test_host_health_counts_both_sources(spark, small_tables):
    report = store.host_health_report(spark, small_tables)
    live = inputs.readings(spark, small_tables).filter("sensor_type = 'system'").count()
    samples = store.read_table(spark, small_tables, "host_samples").select("device", "sampled_at").distinct().count()
    assert report.agg(F.sum("samples")).first()[0] == live + samples
