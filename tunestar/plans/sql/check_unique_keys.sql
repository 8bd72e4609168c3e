-- Key values held by more than one row of their table.
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog), artists AS (SELECT DISTINCT artist_id AS id, artist_name AS name, artist_location AS location, CAST(round(artist_latitude) AS DECIMAL(18,0)) AS latitude, CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude FROM song_catalog), last_ts AS (SELECT userId, max(ts) AS m FROM listen_events WHERE userId IS NOT NULL GROUP BY userId), users AS (SELECT DISTINCT e.userId AS id, e.firstName AS first_name, e.lastName AS last_name, e.gender, e.level FROM listen_events e JOIN last_ts l ON e.userId = l.userId AND e.ts = l.m WHERE e.page = 'NextSong'), time_dim AS (SELECT DISTINCT make_timestamp(ts * 1000000) AS start_time FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT 'users' AS table_name, CAST(id AS VARCHAR) AS key_value, count(*) AS copies FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'songs', id, count(*) FROM songs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'artists', id, count(*) FROM artists WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*) FROM time_dim GROUP BY start_time HAVING count(*) > 1
