-- Events, listeners and sessions per page, method, status and login state.
SELECT page, method, status, auth, count(*) AS events, count(DISTINCT userId) AS listeners, count(DISTINCT sessionId) AS sessions
FROM listen_events GROUP BY page, method, status, auth
