-- Profile at each user's last event of any page, kept when that event is a play.
WITH last_ts AS (SELECT userId, max(ts) AS m FROM listen_events WHERE userId IS NOT NULL GROUP BY userId), users AS (SELECT DISTINCT e.userId AS id, e.firstName AS first_name, e.lastName AS last_name, e.gender, e.level FROM listen_events e JOIN last_ts l ON e.userId = l.userId AND e.ts = l.m WHERE e.page = 'NextSong')
SELECT * FROM users
