-- Plays by hour, by weekday (Sunday 0) and by both.
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog), fact AS (SELECT make_timestamp(e.ts * 1000000) AS start_time, e.userId AS user_id, e.level, s.id AS song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent FROM listen_events e LEFT JOIN songs s ON e.song = s.title AND CAST(round(e.length) AS DECIMAL(18,0)) = s.duration WHERE e.page = 'NextSong'), time_dim AS (SELECT start_time, CAST(hour(start_time) AS SMALLINT) AS hour, CAST(day(start_time) AS SMALLINT) AS day, CAST(weekofyear(start_time) AS SMALLINT) AS week, CAST(month(start_time) AS SMALLINT) AS month, CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS SMALLINT) AS weekday FROM (SELECT DISTINCT make_timestamp(ts * 1000000) AS start_time FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL)),
rows AS (SELECT t.hour, t.weekday FROM fact f JOIN time_dim t ON f.start_time = t.start_time)
SELECT hour, NULL::SMALLINT AS weekday, 1 AS grouping_id, count(*) AS plays FROM rows GROUP BY hour
UNION ALL SELECT NULL, weekday, 2, count(*) FROM rows GROUP BY weekday
UNION ALL SELECT hour, weekday, 0, count(*) FROM rows GROUP BY hour, weekday
