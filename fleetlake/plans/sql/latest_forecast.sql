-- The forecast in force per site at 2026-03-09 00:00 UTC: the newest fetch that has a current block.
SELECT site, fetched_at, current_time, temperature_2m, relative_humidity_2m, weather_code
FROM (
  SELECT site, fetched_at, current.time AS current_time, current.temperature_2m AS temperature_2m,
         current.relative_humidity_2m AS relative_humidity_2m, current.weather_code AS weather_code,
         row_number() OVER (PARTITION BY site ORDER BY fetched_at DESC, current.time DESC NULLS LAST,
                                                    current.temperature_2m DESC NULLS LAST) AS rn
  FROM forecasts
  WHERE current IS NOT NULL AND fetched_at <= TIMESTAMPTZ '2026-03-09 00:00:00+00'
)
WHERE rn = 1
