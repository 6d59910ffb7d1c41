-- Hourly temperature forecasts against the mean measured at the site, by whole days ahead.
WITH observed AS (
    SELECT p.site, date_trunc('hour', m.minute AT TIME ZONE 'UTC') AS hour,
        round(CAST(sum(CAST(m.temperature AS DECIMAL(18, 6))) AS DOUBLE) / count(*), 2) AS t
    FROM recent_minutes m JOIN placements p ON p.name = m.device
    WHERE p.site IS NOT NULL AND m.temperature IS NOT NULL GROUP BY ALL
), entries AS (
    SELECT site, fetched_at AT TIME ZONE 'UTC' AS fetched, hourly.time[i] AS wall, hourly.temperature_2m[i] AS t
    FROM forecasts, unnest(range(1, len(hourly.time) + 1)) AS u(i) WHERE "current" IS NOT NULL
), predicted AS (
    SELECT site, fetched, t, try_strptime(wall, '%Y-%m-%dT%H:00') - INTERVAL 8 HOUR AS hour FROM entries WHERE t IS NOT NULL
), pairs AS (
    SELECT p.site, CAST(floor(epoch(p.hour - p.fetched) / 86400) AS INTEGER) AS lead_day,
        CAST(p.t AS DECIMAL(18, 6)) - CAST(o.t AS DECIMAL(18, 6)) AS error
    FROM predicted p JOIN observed o ON o.site = p.site AND o.hour = p.hour WHERE p.hour >= p.fetched
)
SELECT site, lead_day, count(*) AS n, round(CAST(sum(error) AS DOUBLE) / count(*), 2) AS bias,
    round(CAST(sum(abs(error)) AS DOUBLE) / count(*), 2) AS mae
FROM pairs GROUP BY site, lead_day
