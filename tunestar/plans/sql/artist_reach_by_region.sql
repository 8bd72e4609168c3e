-- Distinct listeners and plays per artist and listener region.
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog),
fact AS (SELECT e.userId AS user_id, s.artist_id, e.location FROM listen_events e LEFT JOIN songs s ON e.song = s.title AND CAST(round(e.length) AS DECIMAL(18,0)) = s.duration WHERE e.page = 'NextSong'),
r AS (SELECT artist_id, trim(regexp_extract(location, ',([^,]*)$', 1)) AS region, user_id FROM fact WHERE artist_id IS NOT NULL AND location LIKE '%,%')
SELECT artist_id, region, count(DISTINCT user_id) AS listeners, count(*) AS plays FROM r GROUP BY artist_id, region
