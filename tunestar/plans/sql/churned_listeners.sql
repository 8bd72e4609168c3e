-- Listeners who cancelled, with activity before cancelling.
WITH r AS (SELECT * FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT userId, min(ts) AS ct FROM r WHERE page = 'Cancellation Confirmation' GROUP BY userId)
SELECT c.userId AS user_id, make_timestamp(c.ct * 1000000) AS churn_time,
  (SELECT count(*) FROM r WHERE r.userId = c.userId AND r.page = 'NextSong' AND r.ts < c.ct) AS plays_before,
  (SELECT count(DISTINCT CAST(make_timestamp(r.ts * 1000000) AS DATE)) FROM r WHERE r.userId = c.userId AND r.ts <= c.ct) AS active_days,
  (SELECT min(level) FROM r WHERE r.userId = c.userId AND r.page = 'Cancellation Confirmation' AND r.ts = c.ct) AS level_at_churn
FROM c
