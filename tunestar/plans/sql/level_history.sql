-- Level versions per listener with validity intervals.
WITH r AS (SELECT DISTINCT userId, ts, level FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL),
p AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev FROM r),
v AS (SELECT userId, ts, level FROM p WHERE prev IS NULL OR prev <> level),
w AS (SELECT *, lead(ts) OVER (PARTITION BY userId ORDER BY ts, level) AS nxt FROM v)
SELECT userId AS user_id, level, make_timestamp(ts * 1000000) AS valid_from, make_timestamp(nxt * 1000000) AS valid_to, nxt IS NULL AS is_current FROM w
