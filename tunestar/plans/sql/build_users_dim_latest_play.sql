-- Profile at each user's last play.
WITH plays AS (SELECT * FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL),
last_play AS (SELECT userId, max(ts) AS m FROM plays GROUP BY userId)
SELECT DISTINCT p.userId AS id, p.firstName AS first_name, p.lastName AS last_name, p.gender, p.level
FROM plays p JOIN last_play l ON p.userId = l.userId AND p.ts = l.m
