-- Listeners, plays, events and errors per device platform.
WITH p AS (
  SELECT *, CASE WHEN userAgent IS NULL THEN 'Unknown'
    WHEN contains(userAgent, 'iPhone') THEN 'iOS' WHEN contains(userAgent, 'Android') THEN 'Android'
    WHEN contains(userAgent, 'Windows') THEN 'Windows' WHEN contains(userAgent, 'Macintosh') THEN 'Mac'
    WHEN contains(userAgent, 'Linux') THEN 'Linux' ELSE 'Other' END AS platform
  FROM listen_events)
SELECT platform, count(DISTINCT userId) AS listeners, count(*) FILTER (WHERE page = 'NextSong') AS plays, count(*) AS events,
  count(*) FILTER (WHERE status = 404) AS errors, (count(*) FILTER (WHERE status = 404)) / count(*) AS error_rate
FROM p GROUP BY platform
