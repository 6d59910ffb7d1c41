"""Fleet-wide defaults shared by every job.

These describe the deployment rather than the data: topic names, the local
wall-clock offset used for chart labels, and the thresholds the collector
applies.  Every job takes them as keyword arguments so a caller can override
them.
"""

SENSOR_TOPIC = "fleet/sensors"
STATUS_TOPIC = "fleet/status"

# Local wall time of the fleet, used for labels and day boundaries.
LOCAL_OFFSET = "+08:00"
LOCAL_OFFSET_SECONDS = 8 * 3600

# Reporting instant of the archived span that the reports describe.
REPORT_AS_OF = "2026-03-09 00:00:00"

# Event-time acceptance window: a payload ts is trusted when
# -MAX_SKEW_S < received_at - ts < MAX_AGE_S.
MAX_AGE_S = 691200
MAX_SKEW_S = 600

BACKFILL_THRESHOLD_S = 30
OFFLINE_TIMEOUT_S = 20
READINGS_KEEP_DAYS = 8
MINUTES_KEEP_YEARS = 2

# The thirteen numeric measures a payload may carry.
MEASURES = (
    "lux", "temperature", "humidity", "pressure", "adc0_voltage", "adc1_voltage",
    "rssi", "uptime", "counter", "mem_free", "mem_used", "cpu_usage", "cpu_temp",
)

# Measures kept in the minute tier and the decimals of their rounded means.
MINUTE_FIELDS = {
    "lux": 1, "temperature": 2, "humidity": 1, "pressure": 1,
    "adc0_voltage": 4, "adc1_voltage": 4, "rssi": 1, "cpu_usage": 1,
    "cpu_temp": 1, "mem_used": 1,
}

# Fields the history endpoint accepts.
SERIES_FIELDS = ("lux", "temperature", "humidity", "pressure", "adc0_voltage", "adc1_voltage", "rssi")
