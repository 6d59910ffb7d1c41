-- Minute-tier host memory as a share of installed memory (8192 MiB when unknown or zero).
SELECT m.device, m.minute, m.mem_used,
       COALESCE(NULLIF(h.total_mb, 0), 8192) AS total_mb,
       round(CAST(m.mem_used AS DECIMAL(30,6)) * 100 / COALESCE(NULLIF(h.total_mb, 0), 8192), 1)::DOUBLE AS mem_pct
FROM minute_history m LEFT JOIN hosts h ON h.device = m.device
WHERE starts_with(m.device, 'hub-')
