-- Rows per log file that arrived after their own day.
WITH r AS (SELECT log_file, CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})-events', 1) AS DATE) AS fd,
  CAST(make_timestamp(ts * 1000000) AS DATE) AS ed FROM listen_events)
SELECT log_file, count(*) AS total_rows, count(*) FILTER (WHERE fd > ed) AS late_rows,
  CAST(coalesce(max(fd - ed) FILTER (WHERE fd > ed), 0) AS INTEGER) AS max_days_late
FROM r GROUP BY log_file
