-- Hourly unweighted mean temperature per device from the minute tier over 720 hours, exact, two decimals.
SELECT device,
       strftime(date_trunc('hour', minute) AT TIME ZONE 'UTC' + INTERVAL 8 HOUR, '%Y-%m-%d %H:00') AS t,
       round(avg(CAST(temperature AS DECIMAL(18,6))), 2)::DOUBLE AS v
FROM minute_history
WHERE temperature IS NOT NULL AND minute > TIMESTAMPTZ '2026-03-09 00:00:00+00' - INTERVAL 720 HOUR
GROUP BY device, date_trunc('hour', minute)
