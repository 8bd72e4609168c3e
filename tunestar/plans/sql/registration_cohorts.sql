-- Monthly retention by registration month.
WITH reg AS (SELECT userId, CAST(date_trunc('month', make_timestamp(min(registration) * 1000)) AS DATE) AS cohort_month FROM listen_events WHERE userId IS NOT NULL AND registration IS NOT NULL GROUP BY userId),
act AS (SELECT DISTINCT userId, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS activity_month FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL),
j AS (SELECT * FROM act JOIN reg USING (userId)),
size AS (SELECT cohort_month, count(DISTINCT userId) AS cohort_size FROM j GROUP BY cohort_month)
SELECT j.cohort_month, j.activity_month, count(*) AS listeners, size.cohort_size, count(*) / size.cohort_size AS share
FROM j JOIN size USING (cohort_month) GROUP BY j.cohort_month, j.activity_month, size.cohort_size
