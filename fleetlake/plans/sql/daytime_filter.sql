-- Catalogued images whose local (UTC+08:00) time of day lies in [04:30, 18:00).
WITH f AS (SELECT DISTINCT ON (path) path, length FROM photo_files),
n AS (SELECT path, length, regexp_extract(path, '/cams/([^/]+)/', 1) AS camera, regexp_extract(path, '([^/]+)$', 1) AS name FROM f),
c AS (
  SELECT camera, path, try_strptime(substring(name, 1, 17), '%Y-%m-%d_%H%M%S') AS wall, length
  FROM n
  WHERE regexp_matches(name, '^[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{6}\.jpg$')
    AND try_strptime(substring(name, 1, 17), '%Y-%m-%d_%H%M%S') IS NOT NULL AND length > 0
)
SELECT camera, path, (wall - INTERVAL 8 HOUR) AT TIME ZONE 'UTC' AS captured_at, length
FROM c
WHERE hour(wall) * 60 + minute(wall) >= 270 AND hour(wall) * 60 + minute(wall) < 1080
