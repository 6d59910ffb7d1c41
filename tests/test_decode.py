from fleetlake.operators import decode as X


def _frames(spark, rows):
    return spark.createDataFrame(
        [(d, s, sensor, bytearray(raw) if raw is not None else None, clock, ticks) for d, s, sensor, raw, clock, ticks in rows],
        "device string, sample_id bigint, sensor string, raw binary, device_clock bigint, ticks_ms bigint",
    )


def _calibration(spark, chip=0x58, p1=36477):
    def words(vals):
        out = b""
        for v in vals:
            out += (v & 0xFFFF).to_bytes(2, "little")
        return bytearray(out)

    temp = words([27504, 26435, -1000])
    pres = words([p1, -10685, 3024, 2855, 140, -7, 15500, -14600, 6000])
    return spark.createDataFrame([("n1", chip, temp, pres)], "device string, chip_id int, temp_coeffs binary, pressure_coeffs binary")


def test_light(spark):
    f = _frames(spark, [("n1", 1, "bh1750", b"\x00\x8f", 0, 0), ("n1", 2, "bh1750", b"\x00", 0, 0), ("n1", 3, "bh1750", None, 0, 0),
                        ("n1", 1, "bh1750", b"\x00\x8f", 0, 0)])
    assert {r.sample_id: r.lux for r in X.decode_light(f).collect()} == {1: 119.2, 2: None, 3: None}


def test_climate(spark):
    f = _frames(spark, [("n1", 1, "sht30", b"\x66\x66\x00\xc1\x47\x00", 0, 0), ("n1", 2, "sht30", b"\x66\x66\x00\xc1\x47", 0, 0)])
    got = {r.sample_id: (r.temperature, r.humidity) for r in X.decode_climate(f).collect()}
    assert got == {1: (25.0, 75.5), 2: (None, None)}


def test_voltage_clamps_and_keeps_missing_null(spark):
    f = _frames(spark, [("n1", 1, "adc0", b"\x20\x00", 0, 0), ("n1", 1, "adc1", b"\xf8\x50", 0, 0), ("n1", 2, "adc0", None, 0, 0),
                        ("n1", 3, "adc1", b"\x00\x02", 0, 0)])
    got = {r.sample_id: (r.adc0_voltage, r.adc1_voltage) for r in X.decode_voltage(f).collect()}
    assert got == {1: (1.024, 0.0), 2: (None, None), 3: (None, 0.0003)}


def test_pressure_fixture(spark):
    f = _frames(spark, [("n1", 1, "bmp280", b"\x7e\xed\x00\x65\x5a\xc0", 0, 0)])
    got = X.decode_pressure(f, _calibration(spark)).collect()[0]
    assert (got.temperature, got.pressure) == (25.1, 1127.6)
    zero = X.decode_pressure(f, _calibration(spark), offset_hpa=0.0).collect()[0]
    assert zero.pressure == 1006.5


def test_pressure_needs_chip_and_divisor(spark):
    f = _frames(spark, [("n1", 1, "bmp280", b"\x7e\xed\x00\x65\x5a\xc0", 0, 0), ("n2", 1, "bmp280", b"\x7e\xed\x00\x65\x5a\xc0", 0, 0)])
    for cal in (_calibration(spark, chip=0x60), _calibration(spark, p1=0)):
        got = {r.device: (r.temperature, r.pressure) for r in X.decode_pressure(f, cal).collect()}
        assert got == {"n1": (None, None), "n2": (None, None)}


def test_device_clock(spark):
    f = _frames(spark, [("n1", 1, "bh1750", b"\x00\x01", 813000000, 12999), ("n1", 2, "bh1750", b"\x00\x01", 813000001, 1000),
                        ("n1", 3, "bh1750", b"\x00\x01", None, 5)])
    got = {r.sample_id: (r.ts, r.uptime) for r in X.convert_device_clock(f).collect()}
    assert got == {1: (None, 12), 2: (1759684801, 1), 3: (None, 0)}


def test_assemble_prefers_sht30(spark):
    f = _frames(spark, [("n1", 1, "sht30", b"\x66\x66\x00\xc1\x47\x00", 0, 0), ("n1", 1, "bmp280", b"\x7e\xed\x00\x65\x5a\xc0", 0, 0),
                        ("n1", 2, "bmp280", b"\x7e\xed\x00\x65\x5a\xc0", 0, 0), ("n1", 3, "bh1750", b"\x00\x8f", 0, 0)])
    got = {r.sample_id: (r.temperature, r.temperature_source, r.pressure, r.lux)
           for r in X.assemble_readings(X.decoded_samples(f, _calibration(spark))).collect()}
    assert got == {1: (25.0, "sht30", 1127.6, None), 2: (25.1, "bmp280", 1127.6, None), 3: (None, None, None, 119.2)}
