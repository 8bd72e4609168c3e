-- Weekly top ten with the rank of the week before.
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog), fact AS (SELECT make_timestamp(e.ts * 1000000) AS start_time, e.userId AS user_id, e.level, s.id AS song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent FROM listen_events e LEFT JOIN songs s ON e.song = s.title AND CAST(round(e.length) AS DECIMAL(18,0)) = s.duration WHERE e.page = 'NextSong'),
c AS (SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, song_id, count(*) AS plays FROM fact WHERE song_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id) AS rank FROM c),
chart AS (SELECT * FROM k WHERE rank <= 10)
SELECT a.week_start, CAST(a.rank AS INTEGER) AS rank, a.song_id, a.plays, CAST(b.rank AS INTEGER) AS prev_rank
FROM chart a LEFT JOIN chart b ON b.week_start = a.week_start - INTERVAL 7 DAY AND b.song_id = a.song_id
