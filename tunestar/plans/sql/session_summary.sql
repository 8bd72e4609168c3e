-- One row per app session.
SELECT userId AS user_id, sessionId AS session_id, make_timestamp(min(ts) * 1000000) AS first_ts, make_timestamp(max(ts) * 1000000) AS last_ts,
  count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
  coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0) AS listening_seconds, count(DISTINCT song) AS distinct_songs
FROM listen_events WHERE userId IS NOT NULL AND sessionId IS NOT NULL GROUP BY 1, 2
