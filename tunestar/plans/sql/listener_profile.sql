-- Plays and listeners by location, level, gender and all three.
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog), fact AS (SELECT make_timestamp(e.ts * 1000000) AS start_time, e.userId AS user_id, e.level, s.id AS song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent FROM listen_events e LEFT JOIN songs s ON e.song = s.title AND CAST(round(e.length) AS DECIMAL(18,0)) = s.duration WHERE e.page = 'NextSong'), last_ts AS (SELECT userId, max(ts) AS m FROM listen_events WHERE userId IS NOT NULL GROUP BY userId), users AS (SELECT DISTINCT e.userId AS id, e.firstName AS first_name, e.lastName AS last_name, e.gender, e.level FROM listen_events e JOIN last_ts l ON e.userId = l.userId AND e.ts = l.m WHERE e.page = 'NextSong'),
g AS (SELECT id, min(gender) AS gender FROM users GROUP BY id),
rows AS (SELECT f.location, f.level, g.gender, f.user_id FROM fact f LEFT JOIN g ON f.user_id = g.id)
SELECT location, NULL::VARCHAR AS level, NULL::VARCHAR AS gender, 3 AS grouping_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM rows GROUP BY location
UNION ALL SELECT NULL, level, NULL, 5, count(*), count(DISTINCT user_id) FROM rows GROUP BY level
UNION ALL SELECT NULL, NULL, gender, 6, count(*), count(DISTINCT user_id) FROM rows GROUP BY gender
UNION ALL SELECT location, level, gender, 0, count(*), count(DISTINCT user_id) FROM rows GROUP BY location, level, gender
