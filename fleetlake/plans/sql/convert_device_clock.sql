-- Unix sample time from a synced year-2000 device clock, and uptime seconds, per sample.
SELECT device, sample_id, device_clock,
       CASE WHEN device_clock > 813000000 THEN device_clock + 946684800 END AS ts,
       ticks_ms // 1000 AS uptime
FROM (SELECT device, sample_id, max(device_clock) AS device_clock, max(ticks_ms) AS ticks_ms FROM frames GROUP BY device, sample_id)
