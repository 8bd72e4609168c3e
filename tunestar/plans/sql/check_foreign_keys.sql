-- Child values with no parent row, per reference.
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog), artists AS (SELECT DISTINCT artist_id AS id, artist_name AS name, artist_location AS location, CAST(round(artist_latitude) AS DECIMAL(18,0)) AS latitude, CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude FROM song_catalog), fact AS (SELECT make_timestamp(e.ts * 1000000) AS start_time, e.userId AS user_id, e.level, s.id AS song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent FROM listen_events e LEFT JOIN songs s ON e.song = s.title AND CAST(round(e.length) AS DECIMAL(18,0)) = s.duration WHERE e.page = 'NextSong'), last_ts AS (SELECT userId, max(ts) AS m FROM listen_events WHERE userId IS NOT NULL GROUP BY userId), users AS (SELECT DISTINCT e.userId AS id, e.firstName AS first_name, e.lastName AS last_name, e.gender, e.level FROM listen_events e JOIN last_ts l ON e.userId = l.userId AND e.ts = l.m WHERE e.page = 'NextSong')
SELECT 'songplays.user_id -> users.id' AS relation, CAST(user_id AS VARCHAR) AS key_value, count(*) AS orphan_rows
  FROM fact WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL SELECT 'songplays.song_id -> songs.id', song_id, count(*) FROM fact
  WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT id FROM songs WHERE id IS NOT NULL) GROUP BY song_id
UNION ALL SELECT 'songplays.artist_id -> artists.id', artist_id, count(*) FROM fact
  WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT id FROM artists WHERE id IS NOT NULL) GROUP BY artist_id
UNION ALL SELECT 'songs.artist_id -> artists.id', artist_id, count(*) FROM songs
  WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT id FROM artists WHERE id IS NOT NULL) GROUP BY artist_id
