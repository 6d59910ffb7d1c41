-- Wind heading (direction the wind blows toward), compass point, heat (>= 30 C) and rain (>= 0.1 mm) flags per fetch.
SELECT site, fetched_at,
       fmod(current.wind_direction_10m + 180.0, 360.0) AS heading,
       ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][CAST(floor((fmod(current.wind_direction_10m + 180.0, 360.0) + 22.5) / 45.0) AS INTEGER) % 8 + 1] AS compass,
       current.temperature_2m >= 30.0 AS is_hot,
       current.precipitation >= 0.1 AS is_rain
FROM forecasts
WHERE current IS NOT NULL
