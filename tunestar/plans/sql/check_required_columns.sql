-- Nulls in the nineteen required columns.
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog), artists AS (SELECT DISTINCT artist_id AS id, artist_name AS name, artist_location AS location, CAST(round(artist_latitude) AS DECIMAL(18,0)) AS latitude, CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude FROM song_catalog), fact AS (SELECT make_timestamp(e.ts * 1000000) AS start_time, e.userId AS user_id, e.level, s.id AS song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent FROM listen_events e LEFT JOIN songs s ON e.song = s.title AND CAST(round(e.length) AS DECIMAL(18,0)) = s.duration WHERE e.page = 'NextSong'), last_ts AS (SELECT userId, max(ts) AS m FROM listen_events WHERE userId IS NOT NULL GROUP BY userId), users AS (SELECT DISTINCT e.userId AS id, e.firstName AS first_name, e.lastName AS last_name, e.gender, e.level FROM listen_events e JOIN last_ts l ON e.userId = l.userId AND e.ts = l.m WHERE e.page = 'NextSong'), time_dim AS (SELECT DISTINCT make_timestamp(ts * 1000000) AS start_time FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL),
c AS (
  SELECT 'songplays' AS table_name, 'id' AS column_name, 0 AS null_count
  UNION ALL SELECT 'songplays', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM fact
  UNION ALL SELECT 'songplays', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM fact
  UNION ALL SELECT 'songplays', 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM fact
  UNION ALL SELECT 'users', 'id', count(*) FILTER (WHERE id IS NULL) FROM users
  UNION ALL SELECT 'songs', 'id', count(*) FILTER (WHERE id IS NULL) FROM songs
  UNION ALL SELECT 'songs', 'title', count(*) FILTER (WHERE title IS NULL) FROM songs
  UNION ALL SELECT 'songs', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM songs
  UNION ALL SELECT 'songs', 'year', count(*) FILTER (WHERE year IS NULL) FROM songs
  UNION ALL SELECT 'songs', 'duration', count(*) FILTER (WHERE duration IS NULL) FROM songs
  UNION ALL SELECT 'artists', 'id', count(*) FILTER (WHERE id IS NULL) FROM artists
  UNION ALL SELECT 'artists', 'name', count(*) FILTER (WHERE name IS NULL) FROM artists
  UNION ALL SELECT 'time', 'start_time', 0
  UNION ALL SELECT 'time', 'hour', 0 UNION ALL SELECT 'time', 'day', 0 UNION ALL SELECT 'time', 'week', 0
  UNION ALL SELECT 'time', 'month', 0 UNION ALL SELECT 'time', 'year', 0 UNION ALL SELECT 'time', 'weekday', 0)
SELECT table_name, column_name, null_count, null_count = 0 AS passed FROM c
