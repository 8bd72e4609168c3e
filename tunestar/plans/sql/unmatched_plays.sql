-- Plays finding no catalog song, with diagnoses.
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog),
p AS (SELECT e.song, CAST(round(e.length) AS DECIMAL(18,0)) AS len FROM listen_events e WHERE e.page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM songs s WHERE s.title = e.song AND s.duration = CAST(round(e.length) AS DECIMAL(18,0))))
SELECT song, len AS length, count(*) AS plays,
  EXISTS (SELECT 1 FROM songs s WHERE s.title = p.song) AS title_known,
  EXISTS (SELECT 1 FROM songs s WHERE s.duration = p.len AND lower(trim(s.title)) = lower(trim(p.song))) AS folded_match
FROM p GROUP BY song, len
