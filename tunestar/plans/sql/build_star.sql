-- Row counts of the five star tables after one build.
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog), artists AS (SELECT DISTINCT artist_id AS id, artist_name AS name, artist_location AS location, CAST(round(artist_latitude) AS DECIMAL(18,0)) AS latitude, CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude FROM song_catalog), fact AS (SELECT make_timestamp(e.ts * 1000000) AS start_time, e.userId AS user_id, e.level, s.id AS song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent FROM listen_events e LEFT JOIN songs s ON e.song = s.title AND CAST(round(e.length) AS DECIMAL(18,0)) = s.duration WHERE e.page = 'NextSong'), last_ts AS (SELECT userId, max(ts) AS m FROM listen_events WHERE userId IS NOT NULL GROUP BY userId), users AS (SELECT DISTINCT e.userId AS id, e.firstName AS first_name, e.lastName AS last_name, e.gender, e.level FROM listen_events e JOIN last_ts l ON e.userId = l.userId AND e.ts = l.m WHERE e.page = 'NextSong'), time_dim AS (SELECT DISTINCT make_timestamp(ts * 1000000) AS start_time FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT 'time' AS table_name, (SELECT count(*) FROM time_dim) AS row_count
UNION ALL SELECT 'artists', (SELECT count(*) FROM artists)
UNION ALL SELECT 'songs', (SELECT count(*) FROM songs)
UNION ALL SELECT 'users', (SELECT count(*) FROM users)
UNION ALL SELECT 'songplays', (SELECT count(*) FROM fact)
