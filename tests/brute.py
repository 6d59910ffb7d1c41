"""Plain-Python versions of the ingest rules, used to check the Spark jobs on real tables."""

import datetime as dt
import json
import math

import pyarrow.parquet as pq

MEASURES = ("lux", "temperature", "humidity", "pressure", "adc0_voltage", "adc1_voltage", "rssi", "uptime", "counter",
            "mem_free", "mem_used", "cpu_usage", "cpu_temp")


def number(x):
    if isinstance(x, bool) or not isinstance(x, (int, float)):
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    return float(x)


def text(x):
    if x is None:
        return None
    return x if isinstance(x, str) else json.dumps(x)


def classify(value):
    try:
        s = value.decode("utf-8")
    except UnicodeDecodeError:
        return "encoding", None
    try:
        obj = json.loads(s)
    except ValueError:
        return "syntax", None
    if not isinstance(obj, dict):
        return "not_object", None
    if isinstance(obj.get("device"), (dict, list)) or isinstance(obj.get("type"), (dict, list)):
        return "identity", None
    return None, obj


def messages(tables):
    return pq.read_table(f"{tables}/messages.parquet").to_pylist()


def readings(tables):
    out = {}
    hbs = []
    for m in messages(tables):
        reason, obj = classify(m["value"])
        if reason:
            continue
        device = text(obj.get("device")) or "unknown"
        ip = obj.get("ip") if isinstance(obj.get("ip"), str) and obj.get("ip") else None
        hbs.append({"ingest_seq": m["ingest_seq"], "device": device, "received_at": m["received_at"], "ip": ip,
                    "rssi": number(obj.get("rssi")), "cpu_temp": number(obj.get("cpu_temp"))})
        if m["topic"] == "fleet/status":
            continue
        ts = number(obj.get("ts"))
        rec = m["received_at"]
        lag = rec.timestamp() - ts if ts is not None else None
        ok = lag is not None and -600 < lag < 691200
        et = dt.datetime.fromtimestamp(math.floor(ts), dt.timezone.utc) if ok else rec.replace(microsecond=0)
        row = {"ingest_seq": m["ingest_seq"], "device": device, "sensor_type": text(obj.get("type")) or "unknown", "ip": ip,
               "ts": ts, "lag_s": lag if ok else None, "event_time": et, "received_at": rec,
               "is_backfill": bool(ok and lag > 30)}
        row.update({k: number(obj.get(k)) for k in MEASURES})
        out[m["ingest_seq"]] = row
    return out, hbs


def typed(obj, received, keys):
    """One accepted payload typed like a reading, received at ``received``."""
    ts = number(obj.get("ts"))
    lag = received.timestamp() - ts if ts is not None else None
    ok = lag is not None and -600 < lag < 691200
    et = dt.datetime.fromtimestamp(math.floor(ts), dt.timezone.utc) if ok else received.replace(microsecond=0)
    row = dict(keys)
    row.update({"device": text(obj.get("device")) or "unknown", "sensor_type": text(obj.get("type")) or "unknown",
                "ts": ts, "lag_s": lag if ok else None, "event_time": et, "received_at": received,
                "is_backfill": bool(ok and lag > 30)})
    row.update({k: number(obj.get(k)) for k in MEASURES})
    return row


def spool(tables):
    out = {}
    for r in pq.read_table(f"{tables}/spool_lines.parquet").to_pylist():
        line = r["line"].rstrip(" \t\r")
        if not line:
            continue
        reason, obj = classify(line.encode("utf-8"))
        if reason:
            continue
        out[(r["file"], r["line_no"])] = typed(obj, r["landed_at"], {"file": r["file"], "line_no": r["line_no"]})
    return out


def _u16be(b, i):
    return b[i] * 256 + b[i + 1]


def _s16(u):
    return u - 65536 if u >= 32768 else u


def _round(x, d):
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP))


def decode_frames(tables, offset=121.04):
    """Decoded samples per (device, sample_id), following the sensor datasheet formulas."""
    cal = {r["device"]: r for r in pq.read_table(f"{tables}/calibration.parquet").to_pylist()}
    samples = {}
    for r in pq.read_table(f"{tables}/frames.parquet").to_pylist():
        s = samples.setdefault((r["device"], r["sample_id"]), {"clock": None, "ticks": None})
        if r["device_clock"] is not None:
            s["clock"] = r["device_clock"]
        s["ticks"] = r["ticks_ms"]
        raw = r["raw"]
        if r["sensor"] == "bh1750" and raw is not None and len(raw) == 2:
            s["lux"] = _round(_u16be(raw, 0) / 1.2, 1)
        elif r["sensor"] == "sht30" and raw is not None and len(raw) == 6:
            s["t_sht"] = _round(-45 + 175 * _u16be(raw, 0) / 65535, 1)
            s["humidity"] = _round(100 * _u16be(raw, 3) / 65535, 1)
        elif r["sensor"] in ("adc0", "adc1") and raw is not None and len(raw) == 2:
            from decimal import ROUND_HALF_UP, Decimal

            v = float((Decimal(_s16(_u16be(raw, 0))) * Decimal("0.000125")).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
            s[r["sensor"]] = 0.0 if v < 0 else v
        elif r["sensor"] == "bmp280" and raw is not None and len(raw) == 6:
            c = cal.get(r["device"])
            if not c or c["chip_id"] != 0x58 or len(c["temp_coeffs"]) != 6 or len(c["pressure_coeffs"]) != 18:
                continue
            tc, pc = c["temp_coeffs"], c["pressure_coeffs"]

            def w(b, i):
                return b[2 * i] + 256 * b[2 * i + 1]

            t1, t2, t3 = w(tc, 0), _s16(w(tc, 1)), _s16(w(tc, 2))
            p = [None, w(pc, 0)] + [_s16(w(pc, i)) for i in range(1, 9)]
            at = raw[0] * 4096 + raw[1] * 16 + raw[2] // 16
            ap = raw[3] * 4096 + raw[4] * 16 + raw[5] // 16
            v1 = (at / 16384.0 - t1 / 1024.0) * t2
            v2 = (at / 131072.0 - t1 / 8192.0) ** 2 * t3
            w1 = (v1 + v2) / 2.0 - 64000.0
            w2 = w1 * w1 * p[6] / 32768.0 + 2.0 * w1 * p[5]
            w2 = w2 / 4.0 + 65536.0 * p[4]
            w1 = (p[3] * w1 * w1 / 524288.0 + p[2] * w1) / 524288.0
            w1 = (1.0 + w1 / 32768.0) * p[1]
            if w1 == 0:
                continue
            pa = (1048576.0 - ap - w2 / 4096.0) * 6250.0 / w1
            pa = pa + (p[9] * pa * pa / 2147483648.0 + p[8] * pa / 32768.0 + p[7]) / 16.0
            s["t_bmp"] = _round((v1 + v2) / 5120.0, 1)
            s["pressure"] = _round(pa / 100.0 + offset, 1)
    out = {}
    for key, s in samples.items():
        clock = s["clock"]
        out[key] = {
            "ts": clock + 946684800 if clock is not None and clock > 813000000 else None,
            "uptime": s["ticks"] // 1000, "lux": s.get("lux"),
            "temperature": s.get("t_sht") if s.get("t_sht") is not None else s.get("t_bmp"),
            "humidity": s.get("humidity"), "pressure": s.get("pressure"),
            "adc0_voltage": s.get("adc0"), "adc1_voltage": s.get("adc1"),
        }
    return out
