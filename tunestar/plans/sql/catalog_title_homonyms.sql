-- Titles and whole-second durations shared by several song ids.
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog)
SELECT title, duration, count(DISTINCT id) AS songs, count(DISTINCT artist_id) AS artists FROM songs GROUP BY title, duration HAVING count(DISTINCT id) > 1
