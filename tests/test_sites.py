"""Reports on silences, films, sensor errors and corrected minutes against plain Python on the small tables."""

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fleetlake.plans import inputs, reports, store

SECOND = dt.timedelta(seconds=1)
LOCAL = dt.timedelta(hours=8)


def _mean(values, digits):
    exact = sum(Decimal(repr(v)) for v in values) / len(values)
    return float(exact.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def test_outage_causes(spark, small_tables):
    columns = ["device", "sensor_type", "event_time", "uptime", "lag_s"]
    both = [inputs.readings(spark, small_tables), inputs.spool_readings(spark, small_tables)]
    readings = defaultdict(list)
    for r in (r for rows in both for r in rows.select(*columns).where("lag_s is not null").collect()):
        readings[r.device].append(r)
    periods = defaultdict(list)
    for r in reports.presence_intervals(spark, small_tables).orderBy("online_from").collect():
        periods[r.device].append(r)
    expected = set()
    for device, own in readings.items():
        if not any(r.sensor_type == "sensor" for r in own):
            continue
        boots = [r.event_time - r.uptime * SECOND for r in own if r.uptime is not None]
        for a, b in zip(periods[device], periods[device][1:]):
            start, end = a.online_until - 20 * SECOND, b.online_from
            silent, n = (end - start) / SECOND, len({r.event_time for r in own if start < r.event_time < end})
            restarted = any(start < t < end for t in boots) if boots else None
            expected.add((device, start, end, silent, restarted, n, max(0, int(silent // 2) - n)))
    found = [tuple(r) for r in reports.outage_causes(spark, small_tables).collect()]
    assert set(found) == expected and len(found) == len(expected) > 10


def test_timelapse_reel(spark, small_tables):
    images, days = {}, defaultdict(set)
    for r in reports.daytime_filter(spark, small_tables).collect():
        local = r.captured_at + LOCAL
        key = (r.camera, local.date(), (local.hour * 60 + local.minute - 270) // 10)
        images[key] = min(images.get(key, (r.captured_at, r.path)), (r.captured_at, r.path))
        days[r.camera].add(local.date())
    expected = []
    for camera, own in days.items():
        last, number = None, 0
        for day, slot in ((d, s) for d in sorted(own) for s in range(81)):
            image = images.get((camera, day, slot))
            last = image[1] if image else last
            if last:
                number += 1
                expected.append((camera, number, day, slot, last, image is None))
    assert sorted(map(tuple, reports.timelapse_reel(spark, small_tables).collect())) == sorted(expected)


def test_calibrate_nodes(spark, data_root):
    # The smallest tables hold no fetch that meets a node's minutes.
    tables = os.path.join(data_root, "sf0.01")
    names = {"temperature": "temperature_2m", "humidity": "relative_humidity_2m", "pressure": "pressure_msl"}
    site = {r.name: r.site for r in store.read_table(spark, tables, "placements").collect()}
    service = defaultdict(list)
    for r in store.read_table(spark, tables, "forecasts").where("current.time is not null").collect():
        start = dt.datetime.strptime(r.current.time, "%Y-%m-%dT%H:%M") - LOCAL
        for i in range(15):
            service[r.site, start + i * 60 * SECOND].append(r.current)
    errors = defaultdict(list)
    for r in store.read_table(spark, tables, "recent_minutes").collect():
        for current in service.get((site.get(r.device), r.minute), []):
            for measure, name in names.items():
                if r[measure] is not None and current[name] is not None:
                    errors[r.device, measure].append((Decimal(repr(current[name])), Decimal(repr(r[measure]))))
    expected = {}
    for key, pairs in errors.items():
        mean = sum(a - b for a, b in pairs) / len(pairs)
        expected[key] = (len(pairs), float(mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)))
    assert {(r.device, r.measure): (r.n, r.correction) for r in reports.calibrate_nodes(spark, tables).collect()} == expected
    assert expected
