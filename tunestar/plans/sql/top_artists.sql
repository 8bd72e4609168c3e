-- The ten artists with most fact rows, ties by id, with distinct songs played.
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog), artists AS (SELECT DISTINCT artist_id AS id, artist_name AS name, artist_location AS location, CAST(round(artist_latitude) AS DECIMAL(18,0)) AS latitude, CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude FROM song_catalog), fact AS (SELECT make_timestamp(e.ts * 1000000) AS start_time, e.userId AS user_id, e.level, s.id AS song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent FROM listen_events e LEFT JOIN songs s ON e.song = s.title AND CAST(round(e.length) AS DECIMAL(18,0)) = s.duration WHERE e.page = 'NextSong'),
counts AS (SELECT artist_id, count(*) AS plays, count(DISTINCT song_id) AS songs FROM fact WHERE artist_id IS NOT NULL GROUP BY artist_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY plays DESC, artist_id) AS rank FROM counts)
SELECT CAST(rank AS INTEGER) AS rank, r.artist_id, (SELECT min(name) FROM artists a WHERE a.id = r.artist_id) AS name, plays, songs
FROM ranked r WHERE rank <= 10
