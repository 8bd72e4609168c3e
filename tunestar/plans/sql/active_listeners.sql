-- Daily, 7-day and 30-day distinct active listeners.
WITH a AS (SELECT DISTINCT userId, CAST(make_timestamp(ts * 1000000) AS DATE) AS d FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
days AS (SELECT CAST(g AS DATE) AS d FROM (SELECT min(d) AS lo, max(d) AS hi FROM a), generate_series(lo, hi, INTERVAL 1 DAY) t(g))
SELECT days.d AS activity_date,
  (SELECT count(DISTINCT userId) FROM a WHERE a.d = days.d) AS dau,
  (SELECT count(DISTINCT userId) FROM a WHERE a.d BETWEEN days.d - 6 AND days.d) AS wau,
  (SELECT count(DISTINCT userId) FROM a WHERE a.d BETWEEN days.d - 29 AND days.d) AS mau
FROM days
