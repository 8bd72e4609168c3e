-- Fact rows numbered from 0 in the order of all their columns, nulls first.
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog), fact AS (SELECT make_timestamp(e.ts * 1000000) AS start_time, e.userId AS user_id, e.level, s.id AS song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent FROM listen_events e LEFT JOIN songs s ON e.song = s.title AND CAST(round(e.length) AS DECIMAL(18,0)) = s.duration WHERE e.page = 'NextSong')
SELECT row_number() OVER (ORDER BY start_time ASC NULLS FIRST, user_id ASC NULLS FIRST, session_id ASC NULLS FIRST, level ASC NULLS FIRST, song_id ASC NULLS FIRST, artist_id ASC NULLS FIRST, location ASC NULLS FIRST, user_agent ASC NULLS FIRST) - 1 AS id, *
FROM fact
