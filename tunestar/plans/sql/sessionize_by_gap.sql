-- Sessions split at gaps of more than 1800 seconds.
WITH r AS (SELECT * FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
i AS (SELECT DISTINCT userId, ts FROM r),
g AS (SELECT userId, ts, CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800 THEN 1 ELSE 0 END AS s FROM i),
n AS (SELECT userId, ts, sum(s) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sn FROM g)
SELECT r.userId AS user_id, make_timestamp(min(r.ts) * 1000000) AS session_start, make_timestamp(max(r.ts) * 1000000) AS session_end,
  count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays, count(DISTINCT sessionId) AS app_sessions
FROM r JOIN n ON r.userId = n.userId AND r.ts = n.ts GROUP BY r.userId, n.sn
