"""fleetlake: Spark jobs for sensor-fleet telemetry.

Landed JSON messages are validated and turned into typed readings placed at
their event time; device liveness, minute rollups with tiered retention,
time-bucketed series, link diagnostics, raw-frame decoding, host counters,
forecast archives, air quality and time-lapse catalogues are all expressed as
DataFrame transformations that Catalyst can plan and scale out.
"""

__version__ = "0.1.0"
