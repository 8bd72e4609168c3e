-- Events present more than once, identical in every column.
SELECT userId, sessionId, itemInSession, ts, page, log_file, count(*) AS copies
FROM listen_events
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId, log_file
HAVING count(*) > 1
