-- Host gauges per distinct sample with integer unit arithmetic.
SELECT device, sampled_at,
       round(CAST(temp_milli AS DECIMAL(20,0)) / 1000, 1)::DOUBLE AS cpu_temp,
       mem_total_kb // 1024 AS mem_total_mb,
       mem_total_kb // 1024 - mem_avail_kb // 1024 AS mem_used_mb,
       mem_avail_kb // 1024 AS mem_free_mb,
       (frsize * blocks) // 1048576 AS disk_total_mb,
       (frsize * bavail) // 1048576 AS disk_free_mb
FROM (SELECT DISTINCT ON (device, sampled_at) * FROM host_samples)
