-- Songs played again within one session, per listener.
WITH p AS (SELECT DISTINCT userId, sessionId, itemInSession, ts, song FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND song IS NOT NULL),
s AS (SELECT userId, sessionId, song, count(*) - 1 AS r FROM p GROUP BY 1, 2, 3 HAVING count(*) > 1),
us AS (SELECT userId, song, sum(r) AS r FROM s GROUP BY 1, 2),
top AS (SELECT userId, song, row_number() OVER (PARTITION BY userId ORDER BY r DESC, song) AS k FROM us)
SELECT s.userId AS user_id, CAST(sum(r) AS BIGINT) AS repeats, count(DISTINCT sessionId) AS sessions_with_repeat,
  (SELECT song FROM top WHERE top.userId = s.userId AND k = 1) AS top_song
FROM s GROUP BY s.userId
