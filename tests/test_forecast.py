import datetime as dt
import math

from fleetlake.operators import forecast as FC
from fleetlake.sources.tables import SCHEMAS

T = dt.datetime(2026, 3, 5, 15, 15)


def _fc(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["forecasts"])


def _row(site="s", fetched=T, current_time="2026-03-05T23:15", hourly_times=None, temps=None, daily=None, wind=80.0, code=3, error=None,
         current=True, precip=0.0, temp=31.0):
    hourly_times = hourly_times if hourly_times is not None else ["2026-03-05T23:00", "2026-03-06T00:00"]
    temps = temps if temps is not None else [float(i) for i in range(len(hourly_times))]
    n = len(hourly_times)
    cur = (current_time, temp, 60.0, wind, 1010.0, precip, code) if current else None
    hourly = (hourly_times, temps, [50.0] * n, [float(i) for i in range(n)], [10000.0] * n, [5.0] * n)
    return (site, fetched, cur, hourly, daily, error)


def _daily(days=("2026-03-05", "2026-03-06", "2026-03-07"), highs=(20.0, 22.0, None), precip=(0.0, 0.0, 1.5)):
    n = len(days)
    return (list(days), list(highs), [10.0] * n, [f"{d}T06:05" for d in days], [f"{d}T18:10" for d in days], list(precip), [3.0] * n, [1] * n)


def test_align_exact_hour_else_first_later(spark):
    rows = [_row(site="a"), _row(site="b", hourly_times=["2026-03-05T22:00", "2026-03-06T00:00"]),
            _row(site="c", hourly_times=["2026-03-05T21:00"]), _row(site="d", current=False)]
    got = {r.site: (r.matched_time, r.uv_index) for r in FC.align_forecast_hour(_fc(spark, rows)).collect()}
    assert got == {"a": ("2026-03-05T23:00", 0.0), "b": ("2026-03-06T00:00", 1.0), "c": (None, None)}


def test_enrich_conditions(spark):
    got = FC.enrich_conditions(_fc(spark, [_row(wind=80.0), _row(site="n", wind=None, temp=None, precip=None)])).collect()
    by = {r.site: r for r in got}
    assert (by["s"].heading, by["s"].compass, by["s"].is_hot, by["s"].is_rain) == (260.0, "W", True, False)
    assert (by["n"].heading, by["n"].compass, by["n"].is_hot, by["n"].is_rain) == (None, None, None, None)


def test_compass_sectors(spark):
    rows = [_row(site=str(w), wind=w) for w in (157.5, 202.4, 0.0, 337.6)]
    got = {r.site: r.compass for r in FC.enrich_conditions(_fc(spark, rows)).collect()}
    # headings 337.5, 22.4, 180.0 and 157.6
    assert got == {"157.5": "N", "202.4": "N", "0.0": "S", "337.6": "S"}


def test_summary_uses_forecast_in_force(spark):
    old = _row(fetched=T - dt.timedelta(hours=1), daily=_daily())
    failed = _row(fetched=T, current=False, error="boom")
    rows = [old, failed, _row(site="x", fetched=T, daily=(["2026-03-05"], [], [], [], [], [], [], []))]
    got = {r.site: r for r in FC.forecast_summary(_fc(spark, rows), "2026-03-09 00:00:00").collect()}
    s = got["s"]
    assert s.fetched_at.replace(tzinfo=None) == (T - dt.timedelta(hours=1)) and (s.high, s.low, s.sunrise, s.sunset) == (20.0, 10.0, "06:05", "18:10")
    assert (got["x"].high, got["x"].sunrise) == (None, None)


def test_hourly_pairs_by_position(spark):
    times = [f"2026-03-05T{h:02d}:00" for h in range(20)]
    rows = [_row(hourly_times=times, temps=[1.0, None])]
    got = FC.forecast_hourly(_fc(spark, rows)).orderBy("pos").collect()
    assert len(got) == 20 and got[0].temperature_2m == 1.0 and got[1].temperature_2m is None and got[5].temperature_2m is None


def test_daily_labels(spark):
    got = FC.forecast_daily(_fc(spark, [_row(daily=_daily())])).orderBy("pos").collect()
    assert [(r.label, r.high) for r in got] == [("03-05", 20.0), ("03-06", 22.0), ("03-07", None)]


def test_high_vs_outlook_and_precipitation(spark):
    rows = [_row(daily=_daily()), _row(site="dry", daily=_daily(precip=(2.0, None, 0.0)))]
    hv = {r.site: r for r in FC.high_vs_outlook(_fc(spark, rows)).collect()}
    assert (hv["s"].today_high, hv["s"].outlook_mean, hv["s"].delta) == (20.0, 21.0, -1.0)
    pr = {r.site: (r.today_mm, r.next_wet_day) for r in FC.precipitation_outlook(_fc(spark, rows)).collect()}
    assert pr == {"s": (0.0, "2026-03-07"), "dry": (2.0, None)}


def test_day_curve_flags_night(spark):
    times = [f"2026-03-05T{h:02d}:00" for h in range(24)] + [f"2026-03-06T{h:02d}:00" for h in range(24)] + ["2026-03-07T00:00"]
    rows = [_row(hourly_times=times, daily=_daily())]
    got = FC.day_curve(_fc(spark, rows), "2026-03-09 00:00:00").collect()
    today = sorted((r.time, r.is_night) for r in got if r.day_offset == 0)
    assert len(today) == 25 and today[0] == ("2026-03-05T00:00", True) and today[7] == ("2026-03-05T07:00", False)
    assert today[18] == ("2026-03-05T18:00", False) and today[19] == ("2026-03-05T19:00", True)
    assert len([r for r in got if r.day_offset == 1]) == 25


def test_label_weather_keeps_unknown_codes(spark):
    codes = spark.createDataFrame([(3, "Overcast")], "weather_code int, label string")
    got = {r.site: r.label for r in FC.label_weather(_fc(spark, [_row(), _row(site="u", code=99)]), codes).collect()}
    assert got == {"s": "Overcast", "u": None}


def test_moon_phase(spark):
    rows = [_row(fetched=dt.datetime(2000, 1, 6, 18, 14)), _row(site="f", fetched=dt.datetime(2000, 1, 6, 18, 14) + dt.timedelta(days=29.530588853 / 2))]
    got = {r.site: r for r in FC.moon_phase(_fc(spark, rows)).collect()}
    assert got["s"].age_days == 0.0 and got["s"].days_to_new == 0.0 and got["s"].lit == 0.0 and got["s"].waxing
    assert math.isclose(got["f"].lit, 1.0, abs_tol=1e-9) and abs(got["f"].days_to_full) < 1e-6 or abs(got["f"].days_to_full - 29.530588853) < 1e-6


def test_read_forecasts_validity(spark):
    rows = [_row(daily=_daily()), _row(site="e", current=False, error="x" * 3000)]
    got = {r.site: (r.valid, r.n_hourly, r.n_daily) for r in FC.read_forecasts(_fc(spark, rows)).collect()}
    assert got == {"s": (True, 2, 3), "e": (False, 2, None)}
