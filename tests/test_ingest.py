import datetime as dt

from fleetlake.operators import ingest
from tests.conftest import naive
from tests.helpers import BASE, messages, sensor

R = BASE


def _parse(spark, rows):
    return ingest.parse_messages(messages(spark, rows))


def test_rejects_and_reasons(spark):
    rows = [
        sensor(1, "{bad", R),
        sensor(2, "[1]", R),
        sensor(3, "5", R),
        sensor(4, b'{"dev\xff\xfeice": "x"}', R),
        sensor(5, '{"device": "a"} x', R),
        sensor(6, '{"device": "a"}}', R),
        sensor(7, "", R),
        sensor(8, '{"device": {"id": "x"}}', R),
        sensor(9, '{"device": "a", "type": ["sensor"]}', R),
        sensor(10, '  {"device": "a"}\n', R),
        sensor(11, '{"device": "a", "humidity": NaN}', R),
        sensor(12, '{"device": "a", "lux": 1, "lux": 2}', R),
        sensor(13, '{"device": "a", "note": "x } y", "t": {"k": [1, {"z": 2}]}}', R),
        sensor(14, '{"device": "a"} {"device": "b"}', R),
        sensor(15, " NaN ", R),
        sensor(16, "-Infinity", R),
    ]
    got = {r.ingest_seq: (r.reason, r.accepted, r.head) for r in _parse(spark, rows).collect()}
    assert got[1][0] == "syntax" and got[2][0] == "not_object" and got[3][0] == "not_object"
    assert got[4][0] == "encoding"
    assert got[5][0] == "syntax" and got[6][0] == "syntax" and got[7][0] == "syntax" and got[14][0] == "syntax"
    assert got[8][0] == "identity" and got[9][0] == "identity"
    assert got[15][0] == "not_object" and got[16][0] == "not_object"
    for seq in (10, 11, 12, 13):
        assert got[seq][1] is True and got[seq][2] is None
    assert bytes(got[1][2]) == b"{bad"
    assert bytes(got[4][2]).startswith(b'{"dev\xff')


def test_head_is_first_80_bytes(spark):
    long = '{"device": "' + "x" * 200
    got = _parse(spark, [sensor(1, long, R)]).collect()[0]
    assert bytes(got.head) == long.encode()[:80]


def test_accepted_plus_rejected_equals_input(spark):
    rows = [sensor(i, v, R) for i, v in enumerate(["{}", "{", "[]", '{"a":1}', "null", '{"device": null}'])]
    parsed = _parse(spark, rows)
    assert parsed.filter("accepted").count() + parsed.filter("not accepted").count() == len(rows)


def test_clean_measures_keeps_only_numbers(spark):
    values = ['12.5', '0', '"12.5"', 'true', '[1]', 'null', 'NaN', '{"v": 1}', '-3', '1e2']
    rows = [sensor(i, '{"device": "d", "lux": %s}' % v, R) for i, v in enumerate(values)]
    rows.append(sensor(99, '{"device": "d"}', R))
    got = {r.ingest_seq: r.lux for r in ingest.to_readings(_parse(spark, rows)).collect()}
    assert [got[i] for i in range(len(values))] == [12.5, 0.0, None, None, None, None, None, None, -3.0, 100.0]
    assert got[99] is None


def test_repeated_key_keeps_last_value(spark):
    got = ingest.to_readings(_parse(spark, [sensor(1, '{"device": "d", "lux": 5, "lux": 0.0}', R)])).collect()[0]
    assert got.lux == 0.0


def test_identity_defaults(spark):
    rows = [
        sensor(1, '{"type": "sensor"}', R),
        sensor(2, '{"device": null, "type": null}', R),
        sensor(3, '{"device": "OUT-1", "ip": ""}', R),
        sensor(4, '{"device": "out-1 ", "ip": "0.0.0.0"}', R),
        sensor(5, '{"device": 7, "type": true, "ip": null}', R),
    ]
    got = {r.ingest_seq: (r.device, r.sensor_type, r.ip) for r in ingest.to_readings(_parse(spark, rows)).collect()}
    assert got[1] == ("unknown", "sensor", None)
    assert got[2] == ("unknown", "unknown", None)
    assert got[3] == ("OUT-1", "unknown", None)
    assert got[4] == ("out-1 ", "unknown", "0.0.0.0")
    assert got[5] == ("7", "true", None)


def test_status_topic_adds_no_reading(spark):
    rows = [sensor(1, '{"device": "a", "online": true}', R, topic="fleet/status"), sensor(2, '{"device": "a"}', R)]
    parsed = _parse(spark, rows)
    assert [r.ingest_seq for r in ingest.to_readings(parsed).collect()] == [2]
    routes = {r.ingest_seq: (r.adds_reading, r.is_heartbeat) for r in ingest.route_topics(parsed).collect()}
    assert routes == {1: (False, True), 2: (True, True)}


def test_event_time_rules(spark):
    r = R.replace(microsecond=250000)
    epoch = r.timestamp()
    cases = {
        1: (epoch - 30, "ts", 30, False),
        2: (epoch - 31, "ts", 31, True),
        3: (epoch - 3600, "ts", 3600, True),
        4: (epoch - 691199, "ts", 691199, True),
        5: (epoch - 691200, "arrival", None, False),
        6: (epoch + 599, "ts", -599, False),
        7: (epoch + 600, "arrival", None, False),
    }
    rows = [sensor(k, {"device": "d", "ts": v[0]}, r) for k, v in cases.items()]
    rows += [sensor(8, {"device": "d"}, r), sensor(9, {"device": "d", "ts": True}, r), sensor(10, {"device": "d", "ts": "1"}, r)]
    got = {x.ingest_seq: x for x in ingest.to_readings(_parse(spark, rows)).collect()}
    for k, (t, where, lag, late) in cases.items():
        row = got[k]
        if where == "ts":
            assert naive(row.event_time) == naive(dt.datetime.fromtimestamp(int(t // 1), dt.timezone.utc))
            assert abs(row.lag_s - lag) < 1e-6
        else:
            assert naive(row.event_time) == naive(r.replace(microsecond=0))
            assert row.lag_s is None
        assert row.is_backfill is late
    for k in (8, 9, 10):
        assert got[k].lag_s is None and got[k].is_backfill is False
        assert naive(got[k].event_time) == naive(r.replace(microsecond=0))
    assert got[9].ts is None and got[10].ts is None


def test_reject_summary(spark):
    rows = [sensor(1, "{", R), sensor(2, "{", R), sensor(3, "[]", R), sensor(4, '{"a":1}', R)]
    got = {(r.topic, r.reason): r.n for r in ingest.reject_summary(_parse(spark, rows)).collect()}
    assert got == {("fleet/sensors", "syntax"): 2, ("fleet/sensors", "not_object"): 1}


def test_numeric_names_keep_their_text(spark):
    # Payloads made up for this test.
    sent = ['{"device": 1}', '{"device": 1.0, "type": 2.5}', '{"device": "1.0"}', '{"device": true}']
    rows = messages(spark, [sensor(i, text, BASE) for i, text in enumerate(sent)])
    got = ingest.to_readings(ingest.parse_messages(rows)).orderBy("ingest_seq").collect()
    assert [(r.device, r.sensor_type) for r in got] == [("1", "unknown"), ("1.0", "2.5"), ("1.0", "unknown"), ("true", "unknown")]
