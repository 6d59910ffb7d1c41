import datetime as dt
from fleetlake.plans import store as S
from fleetlake.session import fresh_dir
from fleetlake.sources import sinks
from fleetlake.sources.catalog import DateTable

T = dt.datetime(2026, 3, 1, 0, 0, 0)


def _open(spark, folder):
    columns = "ingest_seq bigint, device string, event_time timestamp, loaded string"
    return DateTable(spark, "t_" + folder.rsplit("-", 1)[1], folder, columns)


def test_upsert_rewrites_only_touched_dates_and_is_idempotent(spark):
    cols = ", ".join(f"{c} double" for c in ["lux", "temperature", "humidity", "pressure", "adc0_voltage", "adc1_voltage",
                                             "rssi", "cpu_usage", "cpu_temp", "mem_used"])
    schema = f"device string, minute timestamp, {cols}, n bigint"
    blank = [None] * 9
    existing = spark.createDataFrame([("d", T, 1.0, *blank, 5), ("d", T + dt.timedelta(days=1), 2.0, *blank, 6),
                                      ("e", T, 7.0, *blank, 1)], schema)
    fresh = spark.createDataFrame([("d", T, 9.0, *blank, 1), ("f", T, 3.0, *blank, 2)], schema)
    store = S.new_store(spark)
    S.import_minutes(store, existing)
    untouched = {f for f in store.minutes.read().inputFiles() if "2026-03-02" in f}
    assert S.upsert_minutes(store.minutes, fresh) == ["2026-03-01"]
    first = sorted((r.device, r.minute, r.lux, r.n) for r in store.minutes.read().collect())
    S.upsert_minutes(store.minutes, fresh)
    second = sorted((r.device, r.minute, r.lux, r.n) for r in store.minutes.read().collect())
    assert untouched <= set(store.minutes.read().inputFiles())
    assert first == second
    assert [(d, lux, n) for d, _, lux, n in first] == [("d", 9.0, 1), ("d", 2.0, 6), ("e", 7.0, 1), ("f", 3.0, 2)]


def test_replace_table_swaps_in_whole(spark):
    path = fresh_dir(spark, "t-status")
    a = spark.createDataFrame([("d", 1)], "device string, v int")
    b = spark.createDataFrame([("d", 2), ("e", 3)], "device string, v int")
    sinks.replace_table(a, path)
    sinks.replace_table(b, path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [("d", 2), ("e", 3)]
