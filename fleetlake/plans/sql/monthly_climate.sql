-- Mean temperature, daily highs and lows per device and local month; newer minutes replace older ones.
WITH minutes AS (
    SELECT device, minute, temperature FROM recent_minutes
    UNION ALL
    SELECT device, minute, temperature FROM minute_history h
    WHERE NOT EXISTS (SELECT 1 FROM recent_minutes r WHERE r.device = h.device AND r.minute = h.minute)
), local AS (
    SELECT device, CAST((minute AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS day, CAST(temperature AS DECIMAL(18, 6)) AS t
    FROM minutes WHERE temperature IS NOT NULL
), daily AS (
    SELECT device, day, sum(t) AS total, count(*) AS n, max(t) AS high, min(t) AS low FROM local GROUP BY ALL
), monthly AS (
    SELECT device, date_trunc('month', day) AS first_day, count(*) AS days,
        round(CAST(sum(total) AS DOUBLE) / sum(n), 2) AS mean_temp,
        round(CAST(sum(high) AS DOUBLE) / count(*), 2) AS mean_high,
        round(CAST(sum(low) AS DOUBLE) / count(*), 2) AS mean_low
    FROM daily GROUP BY ALL
)
SELECT m.device, strftime(m.first_day, '%Y-%m') AS month, m.days, m.mean_temp, m.mean_high, m.mean_low,
    round(m.mean_temp - b.mean_temp, 2) AS change
FROM monthly m LEFT JOIN monthly b ON b.device = m.device AND b.first_day = m.first_day - INTERVAL 1 YEAR
