-- New and returning listeners per day.
WITH a AS (SELECT DISTINCT userId, CAST(make_timestamp(ts * 1000000) AS DATE) AS d FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT userId, min(d) AS first_d FROM a GROUP BY userId)
SELECT a.d AS activity_date, count(*) FILTER (WHERE f.first_d = a.d) AS new_listeners, count(*) FILTER (WHERE f.first_d < a.d) AS returning_listeners
FROM a JOIN f USING (userId) GROUP BY a.d
