-- Text label of each successful fetch's current weather code; unknown codes keep the row.
SELECT f.site, f.fetched_at, f.current.weather_code AS weather_code, c.label
FROM forecasts f LEFT JOIN weather_codes c ON c.weather_code = f.current.weather_code
WHERE f.current IS NOT NULL
