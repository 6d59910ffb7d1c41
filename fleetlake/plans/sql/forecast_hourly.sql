-- The first 24 hourly time and temperature pairs of every successful fetch, by position.
SELECT site, fetched_at, CAST(i - 1 AS INTEGER) AS pos, hourly.time[i] AS time, hourly.temperature_2m[i] AS temperature_2m
FROM forecasts, range(1, least(len(hourly.time), 24) + 1) AS r(i)
WHERE current IS NOT NULL AND hourly IS NOT NULL
