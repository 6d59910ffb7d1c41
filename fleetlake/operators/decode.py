"""Decoding archived raw sensor frames into readings.

The nodes decode one frame at a time on the device; here whole archives are
decoded with native expressions, so a corrected formula can be applied to
history.  A missing, null or wrong-length frame yields null, as a failed read
does.  Each frame is decoded on its own row, then the values of one sample are
gathered with one ``groupBy`` (partial aggregation keeps a busy device
cheap); only BMP280 frames join the calibration table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.binary import byte_at, has_length, int_div, s16be, s16le, u16be, u16le

CHIP_ID = 0x58
PRESSURE_OFFSET_HPA = 121.04
# Seconds from 1970-01-01 to 2000-01-01, and the smallest 2000-epoch clock
# that counts as synced.
Y2K_EPOCH = 946684800
CLOCK_SYNCED_ABOVE = 813000000

SENSORS = ("bh1750", "sht30", "bmp280", "adc0", "adc1")


def light_lux(raw: Column) -> Column:
    """BH1750: unsigned big-endian 16 bits / 1.2, one decimal."""
    return F.when(has_length(raw, 2), F.round(u16be(raw, 0) / F.lit(1.2), 1))


def climate(raw: Column) -> tuple[Column, Column]:
    """SHT30: temperature and humidity from bytes 0-1 and 3-4, one decimal each."""
    ok = has_length(raw, 6)
    t = F.when(ok, F.round(F.lit(-45.0) + F.lit(175.0) * u16be(raw, 0) / F.lit(65535.0), 1))
    h = F.when(ok, F.round(F.lit(100.0) * u16be(raw, 3) / F.lit(65535.0), 1))
    return t, h


def voltage(raw: Column) -> Column:
    """ADS1115: signed 16 bits x 4.096/32768 in exact decimals, four decimals, negatives clamp to 0."""
    exact = s16be(raw, 0).cast("decimal(10,0)") * F.lit(0.000125).cast("decimal(10,6)")
    v = F.round(exact, 4).cast("double")
    return F.when(has_length(raw, 2), F.when(v < 0, F.lit(0.0)).otherwise(v))


def with_pressure(df: DataFrame, offset_hpa: float = PRESSURE_OFFSET_HPA, raw: str = "raw") -> DataFrame:
    """BMP280 compensation in floating point; adds ``temp_bmp280`` and ``pressure`` (hPa).

    Needs ``chip_id``, ``temp_coeffs`` and ``pressure_coeffs`` beside the raw
    frame.  Intermediate values are separate projected columns, so each is
    computed once per row rather than repeated inside one deep expression.
    """
    r = F.col(raw)
    tc, pc = F.col("temp_coeffs"), F.col("pressure_coeffs")
    ok = has_length(r, 6) & (F.col("chip_id") == F.lit(CHIP_ID)) & has_length(tc, 6) & has_length(pc, 18)
    staged = df.select(
        "*",
        ok.alias("__ok"),
        (byte_at(r, 0) * 4096 + byte_at(r, 1) * 16 + int_div(byte_at(r, 2), 16)).cast("double").alias("__at"),
        (byte_at(r, 3) * 4096 + byte_at(r, 4) * 16 + int_div(byte_at(r, 5), 16)).cast("double").alias("__ap"),
        u16le(tc, 0).cast("double").alias("__t1"), s16le(tc, 2).cast("double").alias("__t2"),
        s16le(tc, 4).cast("double").alias("__t3"), u16le(pc, 0).cast("double").alias("__p1"),
        *[s16le(pc, 2 * i).cast("double").alias(f"__p{i + 1}") for i in range(1, 9)],
    )
    c = F.col
    staged = staged.withColumn(
        "__v1", (c("__at") / 16384.0 - c("__t1") / 1024.0) * c("__t2")
    ).withColumn("__d", c("__at") / 131072.0 - c("__t1") / 8192.0)
    staged = staged.withColumn("__fine", c("__v1") + c("__d") * c("__d") * c("__t3"))
    staged = staged.withColumn("__w1", c("__fine") / 2.0 - 64000.0)
    staged = staged.withColumn("__w2", c("__w1") * c("__w1") * c("__p6") / 32768.0 + 2.0 * c("__w1") * c("__p5"))
    staged = staged.withColumn("__w2", c("__w2") / 4.0 + 65536.0 * c("__p4"))
    staged = staged.withColumn("__w1b", (c("__p3") * c("__w1") * c("__w1") / 524288.0 + c("__p2") * c("__w1")) / 524288.0)
    staged = staged.withColumn("__w1c", (1.0 + c("__w1b") / 32768.0) * c("__p1"))
    staged = staged.withColumn(
        "__pa", F.when(c("__w1c") != 0, (1048576.0 - c("__ap") - c("__w2") / 4096.0) * 6250.0 / c("__w1c"))
    )
    staged = staged.withColumn(
        "__pa", c("__pa") + (c("__p9") * c("__pa") * c("__pa") / 2147483648.0 + c("__p8") * c("__pa") / 32768.0 + c("__p7")) / 16.0
    )
    valid = c("__ok") & (c("__w1c") != 0)
    out = staged.withColumn("temp_bmp280", F.when(valid, F.round(c("__fine") / 5120.0, 1))).withColumn(
        "pressure", F.when(valid, F.round(c("__pa") / 100.0 + F.lit(offset_hpa), 1))
    )
    return out.drop(*[x for x in out.columns if x.startswith("__")])


def _decoded_rows(frames: DataFrame, calibration: DataFrame | None, offset_hpa: float) -> DataFrame:
    """Decode every frame row on its own; only BMP280 rows meet the calibration table.

    Decoding before grouping means the shuffle carries a few doubles per
    frame instead of raw bytes, and the grouping is a hash aggregate.
    """
    raw = F.col("raw")
    sensor = F.col("sensor")
    t_sht, h_sht = climate(raw)
    plain = frames.filter(sensor != "bmp280").select(
        "device", "sample_id", "sensor", "device_clock", "ticks_ms",
        F.when(sensor == "bh1750", light_lux(raw)).alias("lux"),
        F.when(sensor == "sht30", t_sht).alias("temp_sht30"),
        F.when(sensor == "sht30", h_sht).alias("humidity"),
        F.lit(None).cast("double").alias("temp_bmp280"),
        F.lit(None).cast("double").alias("pressure"),
        F.when(sensor == "adc0", voltage(raw)).alias("adc0_voltage"),
        F.when(sensor == "adc1", voltage(raw)).alias("adc1_voltage"),
    )
    bmp = frames.filter(sensor == "bmp280")
    if calibration is not None:
        # One calibration row per device: Spark broadcasts it when its measured
        # size is under the threshold and shuffles both sides otherwise.
        decoded = with_pressure(bmp.join(calibration, on="device", how="left"), offset_hpa)
    else:
        decoded = bmp.select("*", *[F.lit(None).cast("double").alias(c) for c in ("temp_bmp280", "pressure")])
    pressed = decoded.select(
        "device", "sample_id", "sensor", "device_clock", "ticks_ms",
        *[F.lit(None).cast("double").alias(c) for c in ("lux", "temp_sht30", "humidity")],
        "temp_bmp280", "pressure",
        *[F.lit(None).cast("double").alias(c) for c in ("adc0_voltage", "adc1_voltage")],
    )
    return plain.unionByName(pressed)


_DECODED = ("lux", "temp_sht30", "humidity", "temp_bmp280", "pressure", "adc0_voltage", "adc1_voltage")


def sample_values(frames: DataFrame, calibration: DataFrame | None = None,
                  offset_hpa: float = PRESSURE_OFFSET_HPA) -> DataFrame:
    """One row per ``(device, sample_id)`` with every decoded value and the clock fields.

    Copies of a frame are identical, so the maximum over copies is the value.
    """
    rows = _decoded_rows(frames, calibration, offset_hpa)
    return rows.groupBy("device", "sample_id").agg(
        *[F.max(c).alias(c) for c in _DECODED],
        F.max("device_clock").alias("device_clock"),
        F.max("ticks_ms").alias("ticks_ms"),
    )


def _sensor_rows(frames: DataFrame, sensors) -> DataFrame:
    return frames.filter(F.col("sensor").isin(*sensors))


def decode_light(frames: DataFrame) -> DataFrame:
    return sample_values(_sensor_rows(frames, ["bh1750"])).select("device", "sample_id", "lux")


def decode_climate(frames: DataFrame) -> DataFrame:
    rows = sample_values(_sensor_rows(frames, ["sht30"]))
    return rows.select("device", "sample_id", F.col("temp_sht30").alias("temperature"), "humidity")


def decode_voltage(frames: DataFrame) -> DataFrame:
    rows = sample_values(_sensor_rows(frames, ["adc0", "adc1"]))
    return rows.select("device", "sample_id", "adc0_voltage", "adc1_voltage")


def decode_pressure(frames: DataFrame, calibration: DataFrame, offset_hpa: float = PRESSURE_OFFSET_HPA) -> DataFrame:
    rows = sample_values(_sensor_rows(frames, ["bmp280"]), calibration, offset_hpa)
    return rows.select("device", "sample_id", F.col("temp_bmp280").alias("temperature"), "pressure")


def device_clock(samples: DataFrame) -> list[Column]:
    """Unix sample time from a synced year-2000 clock, and uptime seconds."""
    clock = F.col("device_clock")
    ts = F.when(clock > F.lit(CLOCK_SYNCED_ABOVE), clock + F.lit(Y2K_EPOCH)).cast("bigint")
    return [ts.alias("ts"), int_div(F.col("ticks_ms"), 1000).alias("uptime")]


def convert_device_clock(frames: DataFrame) -> DataFrame:
    samples = frames.groupBy("device", "sample_id").agg(
        F.max("device_clock").alias("device_clock"), F.max("ticks_ms").alias("ticks_ms")
    )
    return samples.select("device", "sample_id", "device_clock", *device_clock(samples))


def decoded_samples(frames: DataFrame, calibration: DataFrame, offset_hpa: float = PRESSURE_OFFSET_HPA) -> DataFrame:
    """Every sensor of every sample decoded side by side."""
    samples = sample_values(frames, calibration, offset_hpa)
    return samples.select("device", "sample_id", *device_clock(samples), *_DECODED, "device_clock")


def assemble_readings(decoded: DataFrame) -> DataFrame:
    """One row per sample; temperature from the SHT30, else the BMP280."""
    source = F.when(F.col("temp_sht30").isNotNull(), F.lit("sht30")).when(F.col("temp_bmp280").isNotNull(), F.lit("bmp280"))
    return decoded.select(
        "device", "sample_id", "lux", F.coalesce("temp_sht30", "temp_bmp280").alias("temperature"),
        source.alias("temperature_source"), "humidity", "pressure", "adc0_voltage", "adc1_voltage",
    )


def decode_frames(frames: DataFrame, calibration: DataFrame, offset_hpa: float = PRESSURE_OFFSET_HPA) -> DataFrame:
    """Wide decoded readings per sample, with sample time and uptime."""
    decoded = decoded_samples(frames, calibration, offset_hpa)
    return decoded.select(
        "device", "sample_id", "ts", "uptime", "lux", F.coalesce("temp_sht30", "temp_bmp280").alias("temperature"),
        "humidity", "pressure", "adc0_voltage", "adc1_voltage",
    )
