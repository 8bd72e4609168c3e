-- Cumulative share of each registration cohort on the paid level by each month.
WITH known AS (SELECT * FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
reg AS (SELECT userId, CAST(date_trunc('month', make_timestamp(min(registration) * 1000)) AS DATE) AS cohort_month
  FROM listen_events WHERE userId IS NOT NULL AND registration IS NOT NULL GROUP BY userId),
players AS (SELECT DISTINCT k.userId, reg.cohort_month FROM known k JOIN reg USING (userId) WHERE k.page = 'NextSong'),
paid AS (SELECT userId, CAST(date_trunc('month', make_timestamp(min(ts) * 1000000)) AS DATE) AS paid_month FROM known WHERE level = 'paid' GROUP BY userId),
last AS (SELECT CAST(date_trunc('month', make_timestamp(max(ts) * 1000000)) AS DATE) AS m FROM known),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM players GROUP BY cohort_month),
grid AS (SELECT s.cohort_month, s.cohort_size, CAST(g AS DATE) AS month FROM sizes s, last, generate_series(s.cohort_month, last.m, INTERVAL 1 MONTH) t(g))
SELECT g.cohort_month, g.month, g.cohort_size,
  (SELECT count(*) FROM players p JOIN paid USING (userId) WHERE p.cohort_month = g.cohort_month AND paid.paid_month <= g.month) AS paid_listeners,
  (SELECT count(*) FROM players p JOIN paid USING (userId) WHERE p.cohort_month = g.cohort_month AND paid.paid_month <= g.month) / g.cohort_size AS paid_share
FROM grid g
