-- The ten songs with most fact rows, ties by id.
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog), fact AS (SELECT make_timestamp(e.ts * 1000000) AS start_time, e.userId AS user_id, e.level, s.id AS song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent FROM listen_events e LEFT JOIN songs s ON e.song = s.title AND CAST(round(e.length) AS DECIMAL(18,0)) = s.duration WHERE e.page = 'NextSong'),
counts AS (SELECT song_id, count(*) AS plays FROM fact WHERE song_id IS NOT NULL GROUP BY song_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY plays DESC, song_id) AS rank FROM counts)
SELECT CAST(rank AS INTEGER) AS rank, r.song_id, (SELECT min(title) FROM songs s WHERE s.id = r.song_id) AS title, plays
FROM ranked r WHERE rank <= 10
