-- One row per distinct play instant with its calendar parts (ISO week, Sunday = 0).
WITH time_dim AS (SELECT start_time, CAST(hour(start_time) AS SMALLINT) AS hour, CAST(day(start_time) AS SMALLINT) AS day, CAST(weekofyear(start_time) AS SMALLINT) AS week, CAST(month(start_time) AS SMALLINT) AS month, CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS SMALLINT) AS weekday FROM (SELECT DISTINCT make_timestamp(ts * 1000000) AS start_time FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL))
SELECT * FROM time_dim
