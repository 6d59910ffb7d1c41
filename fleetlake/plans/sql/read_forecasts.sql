-- Each archived fetch with its validity and block sizes.
SELECT site, fetched_at, current IS NOT NULL AS valid,
       CAST(CASE WHEN hourly IS NOT NULL AND hourly.time IS NOT NULL THEN len(hourly.time) END AS INTEGER) AS n_hourly,
       CAST(CASE WHEN daily IS NOT NULL AND daily.time IS NOT NULL THEN len(daily.time) END AS INTEGER) AS n_daily,
       error
FROM forecasts
