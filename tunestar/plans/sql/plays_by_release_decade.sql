-- Plays and songs per release decade, null for unknown year.
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog), fact AS (SELECT make_timestamp(e.ts * 1000000) AS start_time, e.userId AS user_id, e.level, s.id AS song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent FROM listen_events e LEFT JOIN songs s ON e.song = s.title AND CAST(round(e.length) AS DECIMAL(18,0)) = s.duration WHERE e.page = 'NextSong'),
y AS (SELECT id, max(year) AS year FROM songs GROUP BY id),
r AS (SELECT f.song_id, CASE WHEN y.year <> 0 THEN CAST(floor(y.year / 10) * 10 AS INTEGER) END AS decade FROM fact f LEFT JOIN y ON f.song_id = y.id WHERE f.song_id IS NOT NULL)
SELECT decade, count(*) AS plays, count(DISTINCT song_id) AS songs FROM r GROUP BY decade
