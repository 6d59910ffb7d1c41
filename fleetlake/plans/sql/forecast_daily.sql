-- Every forecast day of each successful fetch as an MM-DD label with high and low.
SELECT site, fetched_at, CAST(i - 1 AS INTEGER) AS pos, substring(daily.time[i], 6, 5) AS label,
       daily.temperature_2m_max[i] AS high, daily.temperature_2m_min[i] AS low
FROM forecasts, range(1, len(daily.time) + 1) AS r(i)
WHERE current IS NOT NULL AND daily IS NOT NULL
