-- One artists row per id: the smallest (name, location, latitude, longitude), nulls last.
WITH artists AS (SELECT DISTINCT artist_id AS id, artist_name AS name, artist_location AS location, CAST(round(artist_latitude) AS DECIMAL(18,0)) AS latitude, CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude FROM song_catalog),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS LAST, location ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn FROM artists)
SELECT id, name, location, latitude, longitude FROM ranked WHERE rn = 1
