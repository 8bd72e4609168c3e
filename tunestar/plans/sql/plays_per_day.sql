-- Daily plays, listeners, sessions and paid share.
SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS play_date, count(*) AS plays, count(DISTINCT userId) AS listeners,
  count(DISTINCT (userId, sessionId)) FILTER (WHERE userId IS NOT NULL AND sessionId IS NOT NULL) AS sessions,
  (count(*) FILTER (WHERE level = 'paid')) / count(*) AS paid_share
FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
