-- The hundred song pairs sharing the most sessions.
WITH s AS (SELECT DISTINCT userId, sessionId, song FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND song IS NOT NULL),
p AS (SELECT a.song AS song_a, b.song AS song_b, count(*) AS sessions FROM s a JOIN s b
  ON a.userId = b.userId AND a.sessionId IS NOT DISTINCT FROM b.sessionId AND a.song < b.song GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY sessions DESC, song_a, song_b) AS rank FROM p)
SELECT CAST(rank AS INTEGER) AS rank, song_a, song_b, sessions FROM r WHERE rank <= 100
