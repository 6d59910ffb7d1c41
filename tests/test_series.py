import datetime as dt
import json

import pytest

from fleetlake.operators import series as S
from tests.conftest import naive
from tests.helpers import reading, readings_rows

AS_OF = "2026-03-05 12:02:30"


def test_clock_series_merges_days_but_raw_series_does_not(spark):
    rows = [reading(1, "d", dt.datetime(2026, 3, 4, 12, 3), lux=10.0), reading(2, "d", dt.datetime(2026, 3, 5, 12, 1), lux=30.0)]
    df = readings_rows(spark, rows)
    clock = S.clock_series(df, "lux", AS_OF).collect()
    assert [(r.label, r.value) for r in clock] == [("20:00", 20.0)]
    assert naive(clock[0].first_ts) == dt.datetime(2026, 3, 4, 12, 3)
    raw = S.raw_series(df, "lux", 24, AS_OF).orderBy("t").collect()
    assert [(r.t, r.v) for r in raw] == [("2026-03-04 20:00", 10.0), ("2026-03-05 20:00", 30.0)]


def test_select_series_bounds_and_field_check(spark):
    rows = [reading(1, "d", dt.datetime(2026, 3, 4, 12, 2, 30), lux=1.0), reading(2, "d", dt.datetime(2026, 3, 4, 12, 2, 29), lux=2.0),
            reading(3, "d", dt.datetime(2026, 3, 6), lux=3.0), reading(4, "e", dt.datetime(2026, 3, 5), lux=4.0),
            reading(5, "d", dt.datetime(2026, 3, 5))]
    got = S.select_series(readings_rows(spark, rows), "d", "lux", 24, AS_OF).orderBy("ingest_seq").collect()
    assert [r.ingest_seq for r in got] == [1, 3]
    with pytest.raises(ValueError):
        S.select_series(readings_rows(spark, rows), "d", "mem_free", 24, AS_OF)


def _minutes(spark, rows):
    cols = ", ".join(f"{c} double" for c in ["lux", "temperature", "humidity", "pressure", "adc0_voltage", "adc1_voltage",
                                             "rssi", "cpu_usage", "cpu_temp", "mem_used"])
    data = [(d, m, None, t, *([None] * 7), mem, n) for d, m, t, mem, n in rows]
    return spark.createDataFrame(data, f"device string, minute timestamp, {cols}, n bigint")


def test_rollup_series_unweighted_and_weighted(spark):
    m = _minutes(spark, [("d", dt.datetime(2026, 3, 1, 10, 1), 10.0, None, 30), ("d", dt.datetime(2026, 3, 1, 10, 2), 20.0, None, 10)])
    assert [r.v for r in S.rollup_series(m, "temperature", 720, AS_OF).collect()] == [15.0]
    assert [r.v for r in S.rollup_series(m, "temperature", 720, AS_OF, weighted=True).collect()] == [12.5]
    assert S.rollup_series(m, "temperature", 720, AS_OF).collect()[0].t == "2026-03-01 18:00"


def test_rollup_series_cutoff_is_strict(spark):
    m = _minutes(spark, [("d", dt.datetime(2026, 3, 4, 12, 2, 30), 1.0, None, 1), ("d", dt.datetime(2026, 3, 4, 12, 3), 3.0, None, 1)])
    assert [r.v for r in S.rollup_series(m, "temperature", 24, AS_OF).collect()] == [3.0]


def test_clamp_hours():
    assert [S.clamp_hours(h) for h in (0, "x", 25, 48, 49, 99999, 2.5, "12", "--5", "+5", " -3 ")] == [1, 24, 25, 48, 49, 9600, 24, 12, 24, 5, 1]


def test_tiered_series_picks_one_tier(spark):
    rows = [reading(1, "d", dt.datetime(2026, 3, 5, 11, 1), temperature=10.0), reading(2, "d", dt.datetime(2026, 3, 5, 11, 59), temperature=20.0)]
    raw = readings_rows(spark, rows)
    m = _minutes(spark, [("d", dt.datetime(2026, 3, 5, 11, 30), 99.0, None, 1)])
    assert len(S.tiered_series(raw, m, "temperature", 24, AS_OF).collect()) == 2
    assert [r.v for r in S.tiered_series(raw, m, "temperature", 25, AS_OF).collect()] == [15.0]
    assert [r.v for r in S.tiered_series(raw, m, "temperature", 49, AS_OF).collect()] == [99.0]


def test_limit_series_orders_by_time_across_midnight(spark):
    rows = [reading(1, "d", dt.datetime(2026, 3, 4, 15, 55), rssi=-1.0), reading(2, "d", dt.datetime(2026, 3, 4, 16, 0), rssi=-2.0),
            reading(3, "d", dt.datetime(2026, 3, 4, 16, 5), rssi=-3.0)]
    clock = S.clock_series(readings_rows(spark, rows), "rssi", AS_OF)
    got = S.limit_series(clock, 2).orderBy("position").collect()
    assert [(r.position, r.label) for r in got] == [(1, "23:55"), (2, "00:00")]
    with pytest.raises(ValueError):
        S.limit_series(clock, -1)


def test_memory_percent_defaults(spark):
    m = _minutes(spark, [("hub-1", dt.datetime(2026, 3, 1), None, 1440.0, 1), ("hub-2", dt.datetime(2026, 3, 1), None, 1000.0, 1),
                         ("hub-3", dt.datetime(2026, 3, 1), None, None, 1), ("out-1", dt.datetime(2026, 3, 1), None, 5.0, 1)])
    hosts = spark.createDataFrame([("hub-2", 4000), ("hub-3", 0)], "device string, total_mb bigint")
    got = {r.device: (r.total_mb, r.mem_pct) for r in S.memory_percent(m, hosts).collect()}
    assert got == {"hub-1": (8192, 17.6), "hub-2": (4000, 25.0), "hub-3": (8192, None)}


def test_host_series_keeps_null_buckets(spark):
    rows = [reading(1, "hub-1", dt.datetime(2026, 3, 5, 11, 0), sensor_type="system", mem_used=1440.0),
            reading(2, "hub-1", dt.datetime(2026, 3, 5, 11, 10), sensor_type="system"),
            reading(3, "out-1", dt.datetime(2026, 3, 5, 11, 0), mem_used=5.0)]
    hosts = spark.createDataFrame([], "device string, total_mb bigint")
    got = sorted((r.device, r.label, r.value) for r in S.host_series(readings_rows(spark, rows), hosts, AS_OF).collect())
    assert got == [("hub-1", "19:00", 17.6), ("hub-1", "19:10", None)]


def test_densify_and_export(spark):
    as_of = "2026-03-05 12:00:00"
    rows = [reading(1, "d", dt.datetime(2026, 3, 5, 11, 50, 10), temperature=20.0)]
    dense = S.densify_series(readings_rows(spark, rows), "temperature", as_of).orderBy("t").collect()
    assert len(dense) == 288
    assert naive(dense[0].t) == dt.datetime(2026, 3, 4, 12, 0) and naive(dense[-1].t) == dt.datetime(2026, 3, 5, 11, 55)
    filled = [(naive(r.t), r.v) for r in dense if r.v is not None]
    assert filled == [(dt.datetime(2026, 3, 5, 11, 50), 20.0)]
    assert dense[0].epoch_s == int(dt.datetime(2026, 3, 4, 12, 0, tzinfo=dt.timezone.utc).timestamp())
    series = spark.createDataFrame([("d", "2026-03-05 10:05", None), ("d", "2026-03-05 10:00", 1.5)], "device string, t string, v double")
    doc = S.export_series(series).collect()[0]
    assert json.loads(doc.json) == [{"t": "2026-03-05 10:00", "v": 1.5}, {"t": "2026-03-05 10:05", "v": None}]


def test_series_extremes_earliest_tie(spark):
    series = spark.createDataFrame([("d", "b", 1.0), ("d", "a", 1.0), ("d", "c", 5.0), ("d", "d", 5.0)], "device string, t string, v double")
    r = S.series_extremes(series).collect()[0]
    assert (r.min_v, r.t_min, r.max_v, r.t_max) == (1.0, "a", 5.0, "c")


def test_hourly_stats(spark):
    rows = [reading(1, "d", dt.datetime(2026, 3, 5, 11, 1), lux=1.0, rssi=-5.0), reading(2, "d", dt.datetime(2026, 3, 5, 11, 2), lux=2.0),
            reading(3, "d", dt.datetime(2026, 3, 5, 11, 2), lux=2.0)]
    got = {r.field: (r.n, r.avg_value, r.min_value, r.max_value) for r in S.hourly_stats(readings_rows(spark, rows)).collect()}
    assert got == {"lux": (3, 5.0 / 3, 1.0, 2.0), "rssi": (1, -5.0, -5.0, -5.0)}
