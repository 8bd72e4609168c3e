-- Plays, seconds and paid plays per listener and month.
SELECT userId AS user_id, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month, count(*) AS plays,
  sum(length) AS seconds, count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
