-- Gap-free calendar over the span of plays.
WITH p AS (SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS d FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL),
days AS (SELECT CAST(g AS DATE) AS d FROM (SELECT min(d) AS lo, max(d) AS hi FROM p), generate_series(lo, hi, INTERVAL 1 DAY) t(g)),
c AS (SELECT d, count(*) AS plays FROM p GROUP BY d)
SELECT days.d AS calendar_date, CAST(day(days.d) AS SMALLINT) AS day, CAST(weekofyear(days.d) AS SMALLINT) AS week,
  CAST(month(days.d) AS SMALLINT) AS month, CAST(year(days.d) AS INTEGER) AS year, CAST(dayofweek(days.d) AS SMALLINT) AS weekday,
  dayofweek(days.d) IN (0, 6) AS is_weekend, coalesce(c.plays, 0) AS plays
FROM days LEFT JOIN c ON days.d = c.d
