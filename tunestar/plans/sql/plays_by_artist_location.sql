-- Plays and artists by the artist's smallest catalog location.
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog), artists AS (SELECT DISTINCT artist_id AS id, artist_name AS name, artist_location AS location, CAST(round(artist_latitude) AS DECIMAL(18,0)) AS latitude, CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude FROM song_catalog), fact AS (SELECT make_timestamp(e.ts * 1000000) AS start_time, e.userId AS user_id, e.level, s.id AS song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent FROM listen_events e LEFT JOIN songs s ON e.song = s.title AND CAST(round(e.length) AS DECIMAL(18,0)) = s.duration WHERE e.page = 'NextSong'),
l AS (SELECT id, min(location) AS location FROM artists GROUP BY id),
r AS (SELECT f.artist_id, l.location FROM fact f LEFT JOIN l ON f.artist_id = l.id WHERE f.artist_id IS NOT NULL)
SELECT location, count(*) AS plays, count(DISTINCT artist_id) AS artists FROM r GROUP BY location
