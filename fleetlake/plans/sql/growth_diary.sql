-- Daytime images per camera and local day beside the weather measured at the camera's site.
WITH files AS (
    SELECT DISTINCT path, regexp_extract(path, '/cams/([^/]+)/', 1) AS camera,
        try_strptime(regexp_extract(path, '([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{6})\.jpg$', 1), '%Y-%m-%d_%H%M%S') AS wall
    FROM photo_files WHERE length > 0 AND regexp_matches(path, '/[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{6}\.jpg$')
), images AS (
    SELECT camera, CAST(wall AS DATE) AS day, count(*) AS images FROM files
    WHERE wall IS NOT NULL AND CAST(wall AS TIME) >= TIME '04:30:00' AND CAST(wall AS TIME) < TIME '18:00:00' GROUP BY ALL
), weather AS (
    SELECT p.site, CAST((m.minute AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS day, max(m.temperature) AS high,
        min(m.temperature) AS low, round(CAST(sum(CAST(m.lux AS DECIMAL(18, 6))) AS DOUBLE) / count(m.lux), 1) AS mean_lux
    FROM recent_minutes m JOIN placements p ON p.name = m.device WHERE p.site IS NOT NULL GROUP BY ALL
)
SELECT i.camera, i.day, p.site, i.images, w.high, w.low, w.mean_lux
FROM images i LEFT JOIN placements p ON p.name = i.camera LEFT JOIN weather w ON w.site = p.site AND w.day = i.day
