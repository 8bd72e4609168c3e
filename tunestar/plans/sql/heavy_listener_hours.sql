-- Listener-hours with more than 40 plays.
SELECT userId AS user_id, make_timestamp((ts - ts % 3600) * 1000000) AS hour_start, count(*) AS plays,
  count(DISTINCT sessionId) AS sessions, sum(length) AS seconds
FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 40
