-- Listeners reaching play, then upgrade page, then submitted upgrade.
WITH r AS (SELECT userId, page, ts FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
s1 AS (SELECT userId, min(ts) AS t FROM r WHERE page = 'NextSong' GROUP BY userId),
s2 AS (SELECT r.userId, min(r.ts) AS t FROM r JOIN s1 ON r.userId = s1.userId AND r.ts >= s1.t WHERE r.page = 'Upgrade' GROUP BY r.userId),
s3 AS (SELECT DISTINCT r.userId FROM r JOIN s2 ON r.userId = s2.userId AND r.ts >= s2.t WHERE r.page = 'Submit Upgrade'),
c AS (SELECT 1 AS step, 'NextSong' AS page, (SELECT count(*) FROM s1) AS listeners
  UNION ALL SELECT 2, 'Upgrade', (SELECT count(*) FROM s2) UNION ALL SELECT 3, 'Submit Upgrade', (SELECT count(*) FROM s3))
SELECT CAST(step AS INTEGER) AS step, page, listeners, listeners / (SELECT listeners FROM c WHERE step = 1) AS conversion FROM c
