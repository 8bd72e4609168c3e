-- Top five songs per region code (text after the last comma of the location).
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog), fact AS (SELECT make_timestamp(e.ts * 1000000) AS start_time, e.userId AS user_id, e.level, s.id AS song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent FROM listen_events e LEFT JOIN songs s ON e.song = s.title AND CAST(round(e.length) AS DECIMAL(18,0)) = s.duration WHERE e.page = 'NextSong'),
r AS (SELECT trim(regexp_extract(location, ',([^,]*)$', 1)) AS region, song_id FROM fact WHERE song_id IS NOT NULL AND location LIKE '%,%'),
c AS (SELECT region, song_id, count(*) AS plays FROM r GROUP BY region, song_id),
k AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY plays DESC, song_id) AS rank FROM c)
SELECT region, CAST(rank AS INTEGER) AS rank, song_id, plays FROM k WHERE rank <= 5
