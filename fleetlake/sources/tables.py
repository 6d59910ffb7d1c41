"""Fixed schemas of the landed tables and a reader that applies them.

Reading with a declared schema keeps a malformed file from changing column
types and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "messages": "topic string, value binary, received_at timestamp, ingest_seq bigint",
    "spool_lines": "file string, line_no bigint, line string, landed_at timestamp",
    "minute_history": (
        "device string, minute timestamp, lux double, temperature double, humidity double, "
        "pressure double, adc0_voltage double, adc1_voltage double, rssi double, cpu_usage double, "
        "cpu_temp double, mem_used double, n bigint"
    ),
    "placements": "name string, site string",
    "frames": (
        "device string, sample_id bigint, sensor string, raw binary, device_clock bigint, ticks_ms bigint"
    ),
    "calibration": "device string, chip_id int, temp_coeffs binary, pressure_coeffs binary",
    "host_samples": (
        "device string, sampled_at timestamp, jiffies array<bigint>, temp_milli bigint, "
        "mem_total_kb bigint, mem_avail_kb bigint, frsize bigint, blocks bigint, bavail bigint"
    ),
    "hosts": "device string, total_mb bigint",
    "forecasts": (
        "site string, fetched_at timestamp, "
        "current struct<time:string, temperature_2m:double, relative_humidity_2m:double, "
        "wind_direction_10m:double, pressure_msl:double, precipitation:double, weather_code:bigint>, "
        "hourly struct<time:array<string>, temperature_2m:array<double>, relative_humidity_2m:array<double>, "
        "uv_index:array<double>, visibility:array<double>, dewpoint_2m:array<double>>, "
        "daily struct<time:array<string>, temperature_2m_max:array<double>, temperature_2m_min:array<double>, "
        "sunrise:array<string>, sunset:array<string>, precipitation_sum:array<double>, "
        "uv_index_max:array<double>, weather_code:array<bigint>>, "
        "error string"
    ),
    "photo_files": "path string, modification_time timestamp, length bigint",
    "air_samples": "site string, t timestamp, pm2_5 double, pm10 double",
    "aqi_breakpoints": "pollutant string, c_lo double, c_hi double, i_lo int, i_hi int",
    "weather_codes": "weather_code int, label string",
}


SCHEMAS["recent_minutes"] = SCHEMAS["minute_history"]


def table_path(tables_dir: str, name: str) -> str:
    """Location of a landed table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
