-- Upgrades, downgrades and other level changes per month.
WITH r AS (SELECT DISTINCT userId, ts, level FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL),
p AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev FROM r),
c AS (SELECT * FROM p WHERE prev IS NOT NULL AND prev <> level)
SELECT CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month,
  count(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS upgrades,
  count(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS downgrades,
  count(*) FILTER (WHERE NOT (prev = 'free' AND level = 'paid') AND NOT (prev = 'paid' AND level = 'free')) AS other_changes,
  count(DISTINCT userId) AS listeners
FROM c GROUP BY 1
