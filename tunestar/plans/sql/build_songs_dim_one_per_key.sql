-- One songs row per id: the smallest (title, artist_id, year, duration), nulls last.
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY title ASC NULLS LAST, artist_id ASC NULLS LAST, year ASC NULLS LAST, duration ASC NULLS LAST) AS rn FROM songs)
SELECT id, title, artist_id, year, duration FROM ranked WHERE rn = 1
