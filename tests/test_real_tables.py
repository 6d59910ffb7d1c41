"""Jobs on the landed test tables against plain-Python versions of the same rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import inputs, reports
from tests import brute

UTC = dt.timezone.utc

@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path

def _utc(t):
    return t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)

def test_readings_match_rules(spark, tables):
    expected, _ = brute.readings(tables)
    cols = ["ingest_seq", "device", "sensor_type", "ip", "ts", "lag_s", "event_time", "is_backfill", *brute.MEASURES]
    got = {r.ingest_seq: r for r in reports.clean_measures(spark, tables).join(
        reports.normalize_identity(spark, tables), "ingest_seq").join(
        reports.resolve_event_time(spark, tables).drop("received_at"), "ingest_seq").join(
        reports.flag_backfill(spark, tables).select("ingest_seq", "is_backfill"), "ingest_seq").collect()}
    assert set(got) == set(expected)
    for seq, e in expected.items():
        g = got[seq].asDict()
        for c in cols:
            gv, ev = g[c], e[c]
            if c == "event_time":
                gv, ev = _utc(gv), _utc(ev)
            assert gv == ev, (seq, c, gv, ev)

def test_parse_law_and_heads(spark, tables):
    parsed = reports.parse_messages(spark, tables).collect()
    msgs = {m["ingest_seq"]: m for m in brute.messages(tables)}
    assert len(parsed) == len(msgs)
    for r in parsed:
        reason, _ = brute.classify(msgs[r.ingest_seq]["value"])
        assert r.accepted == (reason is None)
        assert (bytes(r.head) if r.head is not None else None) == (None if reason is None else msgs[r.ingest_seq]["value"][:80])

def test_device_status_matches(spark, tables):
    _, hbs = brute.readings(tables)
    as_of = dt.datetime(2026, 3, 9, tzinfo=UTC)
    exp = {}
    for h in sorted(hbs, key=lambda h: h["ingest_seq"]):
        if h["received_at"] > as_of:
            continue
        e = exp.setdefault(h["device"], {"last_seen": h["received_at"], "ip": None, "rssi": None, "cpu_temp": None})
        e["last_seen"] = max(e["last_seen"], h["received_at"])
        for c in ("ip", "rssi", "cpu_temp"):
            if h[c] is not None:
                e[c] = h[c]
    got = {r.device: r for r in reports.device_status_view(spark, tables).collect()}
    assert set(got) == set(exp)
    for d, e in exp.items():
        g = got[d]
        assert (_utc(g.last_seen), g.ip, g.rssi, g.cpu_temp) == (e["last_seen"], e["ip"], e["rssi"], e["cpu_temp"])
        assert g.online == (e["last_seen"] >= as_of - dt.timedelta(seconds=20))

def test_latest_and_presence_match(spark, tables):
    rows, hbs = brute.readings(tables)
    latest = {}
    for r in rows.values():
        if r["device"] not in latest or r["ingest_seq"] > latest[r["device"]]:
            latest[r["device"]] = r["ingest_seq"]
    got = {r.device: r.ingest_seq for r in reports.latest_per_device(spark, tables).collect()}
    assert got == latest
    intervals = set()
    by_dev = {}
    for h in hbs:
        by_dev.setdefault(h["device"], []).append(h["received_at"])
    for dev, times in by_dev.items():
        times.sort()
        start, prev, n = times[0], times[0], 1
        for t in times[1:]:
            if (t - prev).total_seconds() > 20:
                intervals.add((dev, start, prev + dt.timedelta(seconds=20), n))
                start, n = t, 0
            prev, n = t, n + 1
        intervals.add((dev, start, prev + dt.timedelta(seconds=20), n))
    got_iv = {(r.device, _utc(r.online_from), _utc(r.online_until), r.n) for r in reports.presence_intervals(spark, tables).collect()}
    assert got_iv == intervals

def test_gaps_and_reboots_match(spark, tables):
    rows, _ = brute.readings(tables)
    gaps = set()
    by_dev = {}
    for r in rows.values():
        by_dev.setdefault(r["device"], set()).add(r["event_time"])
    for dev, times in by_dev.items():
        ts = sorted(times)
        gaps |= {(dev, a, b) for a, b in zip(ts, ts[1:]) if (b - a).total_seconds() > 30}
    got = {(r.device, _utc(r.gap_start), _utc(r.gap_end)) for r in reports.detect_gaps(spark, tables).collect()}
    assert got == gaps
    boots = {}
    seq_rows = sorted((r for r in rows.values() if r["uptime"] is not None), key=lambda r: (r["device"], r["event_time"], r["ingest_seq"]))
    prev_dev, prev_up, boot = None, None, 1
    for r in seq_rows:
        if r["device"] != prev_dev:
            prev_dev, prev_up, boot = r["device"], None, 1
        flag = prev_up is not None and r["uptime"] < prev_up
        boot += flag
        boots[r["ingest_seq"]] = (flag, boot)
        prev_up = r["uptime"]
    assert {r.ingest_seq: (r.is_reboot, r.boot_id) for r in reports.detect_reboots(spark, tables).collect()} == boots


def test_snapshot_health_and_activity(spark, tables):
    rows, hbs = brute.readings(tables)
    snap = {r.device: r for r in reports.current_snapshot(spark, tables).collect()}
    assert set(snap) == {h["device"] for h in hbs}
    for dev, r in snap.items():
        mine = [x for x in rows.values() if x["device"] == dev]
        assert r.ingest_seq == (max(x["ingest_seq"] for x in mine) if mine else None)
        assert r.online is not None
    health = {(r.device, r.day): r for r in reports.link_health_report(spark, tables).collect()}
    per_day = {}
    for x in rows.values():
        key = (x["device"], x["event_time"].date())
        per_day.setdefault(key, [0, 0])
        per_day[key][0] += 1
        per_day[key][1] += x["is_backfill"]
    assert {k: (v.readings, v.backfilled) for k, v in health.items()} == {k: tuple(v) for k, v in per_day.items()}
    hours = {}
    for h in hbs:
        key = h["received_at"].replace(minute=0, second=0, microsecond=0)
        hours.setdefault(key, [0, set()])
        hours[key][0] += 1
        hours[key][1].add(h["device"])
    got = {_utc(r.hour): (r.messages, r.devices) for r in reports.active_devices_hourly(spark, tables).collect()}
    assert set(got) == set(hours)
    for k, (n, devs) in hours.items():
        assert got[k][0] == n and abs(got[k][1] - len(devs)) <= max(1, 0.05 * len(devs))


def test_reject_reasons(spark, tables):
    expected = {}
    for m in brute.messages(tables):
        reason, _ = brute.classify(m["value"])
        if reason:
            key = (m["received_at"].date(), m["topic"], reason)
            expected[key] = expected.get(key, 0) + 1
    got = {(r.day, r.topic, r.reason): r.n for r in reports.reject_summary(spark, tables).collect()}
    assert got == expected


def _boots(rows):
    out = {}
    seq_rows = sorted((r for r in rows.values() if r["uptime"] is not None), key=lambda r: (r["device"], r["event_time"], r["ingest_seq"]))
    prev_dev, prev_up, boot = None, None, 1
    for r in seq_rows:
        if r["device"] != prev_dev:
            prev_dev, prev_up, boot = r["device"], None, 1
        flag = prev_up is not None and r["uptime"] < prev_up
        boot += flag
        out[r["ingest_seq"]] = (flag, boot)
        prev_up = r["uptime"]
    return out


def test_delivery_loss_and_health_counts(spark, tables):
    from decimal import ROUND_HALF_UP, Decimal

    rows, _ = brute.readings(tables)
    boots = _boots(rows)
    groups = {}
    for s, r in rows.items():
        if s in boots and r["sensor_type"] == "sensor" and r["counter"] is not None:
            groups.setdefault((r["device"], boots[s][1]), []).append(r)
    got = {(r.device, r.boot_id): r for r in reports.delivery_loss(spark, tables).collect()}
    assert set(got) == set(groups)
    for key, rs in groups.items():
        first, last = min(r["event_time"] for r in rs), max(r["event_time"] for r in rs)
        expected = int((last - first).total_seconds() // 2) + 1
        received = len({r["counter"] for r in rs})
        pct = float((Decimal(100 * (expected - received)) / Decimal(expected)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
        g = got[key]
        assert (g.expected, g.received, g.loss_pct) == (expected, received, pct), key
    reboots, gaps = {}, {}
    for s, (flag, _) in boots.items():
        if flag:
            key = (rows[s]["device"], rows[s]["event_time"].date())
            reboots[key] = reboots.get(key, 0) + 1
    by_dev = {}
    for r in rows.values():
        by_dev.setdefault(r["device"], set()).add(r["event_time"])
    for dev, times in by_dev.items():
        ts = sorted(times)
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > 30:
                key = (dev, b.date())
                n, longest = gaps.get(key, (0, None))
                gaps[key] = (n + 1, max(longest or 0, (b - a).total_seconds()))
    for r in reports.link_health_report(spark, tables).collect():
        key = (r.device, r.day)
        assert r.reboots == reboots.get(key, 0)
        assert (r.gaps, r.longest_gap_s) == gaps.get(key, (0, None))


def test_host_series(spark, tables):
    import pyarrow.parquet as pq
    from decimal import ROUND_HALF_UP, Decimal

    rows, _ = brute.readings(tables)
    totals = {r["device"]: r["total_mb"] for r in pq.read_table(f"{tables}/hosts.parquet").to_pylist()}
    since = dt.datetime(2026, 3, 8, tzinfo=UTC)
    groups = {}
    for r in rows.values():
        if r["sensor_type"] != "system" or r["event_time"] < since:
            continue
        b = r["event_time"].replace(second=0, microsecond=0, minute=r["event_time"].minute - r["event_time"].minute % 5)
        label = (b + dt.timedelta(hours=8)).strftime("%H:%M")
        g = groups.setdefault((r["device"], label), {"vals": [], "first": r["event_time"]})
        g["first"] = min(g["first"], r["event_time"])
        if r["mem_used"] is not None:
            g["vals"].append(r["mem_used"])
    expected = {}
    for (dev, label), g in groups.items():
        value = None
        if g["vals"]:
            mean = (sum(Decimal(repr(v)) for v in g["vals"]) / len(g["vals"])).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
            total = totals.get(dev) or 8192
            value = float((mean * 100 / total).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
        expected[(dev, label)] = (value, g["first"])
    keep = {}
    for (dev, label), (v, first) in sorted(expected.items(), key=lambda kv: (kv[0][0], kv[1][1], kv[0][1])):
        if sum(1 for k in keep if k[0] == dev) < 288:
            keep[(dev, label)] = (v, first)
    got = {(r.device, r.label): (r.value, _utc(r.first_ts)) for r in reports.host_series(spark, tables).collect()}
    assert got == keep


def test_short_windows_parse_only_their_messages(spark, tables, monkeypatch):
    monkeypatch.setattr(inputs, "_STORED", {})
    since = dt.datetime(2026, 3, 8)
    window = inputs.readings(spark, tables, since=since)
    every = inputs.readings(spark, tables).filter(F.col("event_time") >= F.lit("2026-03-08 00:00:00").cast("timestamp"))
    assert sorted(r.ingest_seq for r in window.select("ingest_seq").collect()) == sorted(r.ingest_seq for r in every.select("ingest_seq").collect())
    (copies,) = inputs._STORED.values()
    assert spark.read.parquet(copies[since]).count() < spark.read.parquet(copies[None]).count()
    # A later window is answered from a copy that covers it.
    inputs.accepted_messages(spark, tables, dt.datetime(2026, 3, 8, 12))
    assert copies.keys() == {since, None}
    plan = inputs.parsed_messages(spark, tables, since)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(received_at" in plan


def test_ordered_reports_shuffle_at_most_three_times(spark, tables):
    for report in (reports.presence_intervals, reports.detect_gaps, reports.detect_reboots, reports.device_inventory, reports.link_health_report):
        plan = report(spark, tables)._jdf.queryExecution().executedPlan().toString()
        assert 1 <= plan.count("Exchange hashpartitioning") <= 3
