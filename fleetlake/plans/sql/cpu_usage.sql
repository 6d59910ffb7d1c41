-- CPU usage per distinct host sample from its counters and the previous sample of the device.
WITH s AS (SELECT DISTINCT ON (device, sampled_at) device, sampled_at, jiffies FROM host_samples),
t AS (
  SELECT device, sampled_at,
         CASE WHEN len(jiffies) >= 7 AND list_count(jiffies[1:7]) = 7 THEN list_sum(jiffies[1:7]) END AS total,
         CASE WHEN len(jiffies) >= 7 AND list_count(jiffies[1:7]) = 7 THEN jiffies[4] + jiffies[5] END AS idle
  FROM s
),
l AS (
  SELECT *, lag(total) OVER w AS prev_total, lag(idle) OVER w AS prev_idle
  FROM t WINDOW w AS (PARTITION BY device ORDER BY sampled_at)
)
SELECT device, sampled_at,
       CASE WHEN total - prev_total > 0
            THEN round(CAST((total - prev_total) - (idle - prev_idle) AS DECIMAL(38,6)) * 100 / CAST(total - prev_total AS DECIMAL(38,6)), 1)::DOUBLE
       END AS cpu_usage
FROM l
