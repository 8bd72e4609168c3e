-- Activity per UTC hour.
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS hour_start, count(*) AS events, count(DISTINCT sessionId) AS sessions,
  count(DISTINCT userId) AS listeners, count(*) FILTER (WHERE userId IS NULL) AS anonymous_events
FROM listen_events WHERE ts IS NOT NULL GROUP BY 1
