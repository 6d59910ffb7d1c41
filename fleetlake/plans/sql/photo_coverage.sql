-- Daily daytime images, bytes and filled ten-minute slots per camera (81 slots from 04:30 local).
WITH f AS (SELECT DISTINCT ON (path) path, length FROM photo_files),
n AS (SELECT path, length, regexp_extract(path, '/cams/([^/]+)/', 1) AS camera, regexp_extract(path, '([^/]+)$', 1) AS name FROM f),
c AS (
  SELECT camera, try_strptime(substring(name, 1, 17), '%Y-%m-%d_%H%M%S') AS wall, length
  FROM n
  WHERE regexp_matches(name, '^[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{6}\.jpg$')
    AND try_strptime(substring(name, 1, 17), '%Y-%m-%d_%H%M%S') IS NOT NULL AND length > 0
),
d AS (SELECT * FROM c WHERE hour(wall) * 60 + minute(wall) >= 270 AND hour(wall) * 60 + minute(wall) < 1080)
SELECT camera, CAST(wall AS DATE) AS day, count(*) AS frames, sum(length) AS bytes,
       count(DISTINCT (hour(wall) * 60 + minute(wall) - 270) // 10) AS slots_filled,
       81 - count(DISTINCT (hour(wall) * 60 + minute(wall) - 270) // 10) AS missed_slots
FROM d GROUP BY camera, CAST(wall AS DATE)
