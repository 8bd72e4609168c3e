-- Share of plays per day that find a catalog song.
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog),
p AS (SELECT row_number() OVER () AS pid, * FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL),
m AS (SELECT p.pid, any_value(CAST(make_timestamp(p.ts * 1000000) AS DATE)) AS d, count(s.id) AS n FROM p LEFT JOIN songs s ON p.song = s.title AND CAST(round(p.length) AS DECIMAL(18,0)) = s.duration GROUP BY p.pid)
SELECT d AS play_date, count(*) AS plays, count(*) FILTER (WHERE n >= 1) AS matched, count(*) FILTER (WHERE n >= 2) AS fanned_out,
  (count(*) FILTER (WHERE n >= 1)) / count(*) AS match_rate
FROM m GROUP BY d
