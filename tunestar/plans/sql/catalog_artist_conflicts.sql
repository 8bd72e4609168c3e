-- Artist ids with several dimension rows.
WITH artists AS (SELECT DISTINCT artist_id AS id, artist_name AS name, artist_location AS location, CAST(round(artist_latitude) AS DECIMAL(18,0)) AS latitude, CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude FROM song_catalog)
SELECT id AS artist_id, count(*) AS variants, count(DISTINCT coalesce(name, chr(0))) AS names,
  count(DISTINCT (location, 1)) AS locations, count(DISTINCT (latitude, longitude)) AS coordinates
FROM artists GROUP BY id HAVING count(*) > 1
