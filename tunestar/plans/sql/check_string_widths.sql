-- Text values over their declared width in UTF-8 bytes.
WITH songs AS (SELECT DISTINCT song_id AS id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog), artists AS (SELECT DISTINCT artist_id AS id, artist_name AS name, artist_location AS location, CAST(round(artist_latitude) AS DECIMAL(18,0)) AS latitude, CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude FROM song_catalog), fact AS (SELECT make_timestamp(e.ts * 1000000) AS start_time, e.userId AS user_id, e.level, s.id AS song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent FROM listen_events e LEFT JOIN songs s ON e.song = s.title AND CAST(round(e.length) AS DECIMAL(18,0)) = s.duration WHERE e.page = 'NextSong'), last_ts AS (SELECT userId, max(ts) AS m FROM listen_events WHERE userId IS NOT NULL GROUP BY userId), users AS (SELECT DISTINCT e.userId AS id, e.firstName AS first_name, e.lastName AS last_name, e.gender, e.level FROM listen_events e JOIN last_ts l ON e.userId = l.userId AND e.ts = l.m WHERE e.page = 'NextSong')
SELECT 'stg_events' AS table_name, 'artist' AS column_name, 255 AS width, count(*) FILTER (WHERE strlen(artist) > 255) AS over_count, CAST(max(strlen(artist)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL SELECT 'stg_events' AS table_name, 'auth' AS column_name, 255 AS width, count(*) FILTER (WHERE strlen(auth) > 255) AS over_count, CAST(max(strlen(auth)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL SELECT 'stg_events' AS table_name, 'firstName' AS column_name, 255 AS width, count(*) FILTER (WHERE strlen(firstName) > 255) AS over_count, CAST(max(strlen(firstName)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL SELECT 'stg_events' AS table_name, 'gender' AS column_name, 1 AS width, count(*) FILTER (WHERE strlen(gender) > 1) AS over_count, CAST(max(strlen(gender)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL SELECT 'stg_events' AS table_name, 'lastName' AS column_name, 255 AS width, count(*) FILTER (WHERE strlen(lastName) > 255) AS over_count, CAST(max(strlen(lastName)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL SELECT 'stg_events' AS table_name, 'level' AS column_name, 20 AS width, count(*) FILTER (WHERE strlen(level) > 20) AS over_count, CAST(max(strlen(level)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL SELECT 'stg_events' AS table_name, 'location' AS column_name, 512 AS width, count(*) FILTER (WHERE strlen(location) > 512) AS over_count, CAST(max(strlen(location)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL SELECT 'stg_events' AS table_name, 'method' AS column_name, 10 AS width, count(*) FILTER (WHERE strlen(method) > 10) AS over_count, CAST(max(strlen(method)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL SELECT 'stg_events' AS table_name, 'page' AS column_name, 255 AS width, count(*) FILTER (WHERE strlen(page) > 255) AS over_count, CAST(max(strlen(page)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL SELECT 'stg_events' AS table_name, 'song' AS column_name, 255 AS width, count(*) FILTER (WHERE strlen(song) > 255) AS over_count, CAST(max(strlen(song)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL SELECT 'stg_events' AS table_name, 'userAgent' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(userAgent) > 256) AS over_count, CAST(max(strlen(userAgent)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL SELECT 'stg_songs' AS table_name, 'artist_id' AS column_name, 255 AS width, count(*) FILTER (WHERE strlen(artist_id) > 255) AS over_count, CAST(max(strlen(artist_id)) AS INTEGER) AS max_bytes FROM song_catalog
UNION ALL SELECT 'stg_songs' AS table_name, 'artist_location' AS column_name, 512 AS width, count(*) FILTER (WHERE strlen(artist_location) > 512) AS over_count, CAST(max(strlen(artist_location)) AS INTEGER) AS max_bytes FROM song_catalog
UNION ALL SELECT 'stg_songs' AS table_name, 'artist_name' AS column_name, 1024 AS width, count(*) FILTER (WHERE strlen(artist_name) > 1024) AS over_count, CAST(max(strlen(artist_name)) AS INTEGER) AS max_bytes FROM song_catalog
UNION ALL SELECT 'stg_songs' AS table_name, 'song_id' AS column_name, 255 AS width, count(*) FILTER (WHERE strlen(song_id) > 255) AS over_count, CAST(max(strlen(song_id)) AS INTEGER) AS max_bytes FROM song_catalog
UNION ALL SELECT 'stg_songs' AS table_name, 'title' AS column_name, 1024 AS width, count(*) FILTER (WHERE strlen(title) > 1024) AS over_count, CAST(max(strlen(title)) AS INTEGER) AS max_bytes FROM song_catalog
UNION ALL SELECT 'songplays' AS table_name, 'level' AS column_name, 255 AS width, count(*) FILTER (WHERE strlen(level) > 255) AS over_count, CAST(max(strlen(level)) AS INTEGER) AS max_bytes FROM fact
UNION ALL SELECT 'songplays' AS table_name, 'song_id' AS column_name, 255 AS width, count(*) FILTER (WHERE strlen(song_id) > 255) AS over_count, CAST(max(strlen(song_id)) AS INTEGER) AS max_bytes FROM fact
UNION ALL SELECT 'songplays' AS table_name, 'artist_id' AS column_name, 255 AS width, count(*) FILTER (WHERE strlen(artist_id) > 255) AS over_count, CAST(max(strlen(artist_id)) AS INTEGER) AS max_bytes FROM fact
UNION ALL SELECT 'songplays' AS table_name, 'location' AS column_name, 255 AS width, count(*) FILTER (WHERE strlen(location) > 255) AS over_count, CAST(max(strlen(location)) AS INTEGER) AS max_bytes FROM fact
UNION ALL SELECT 'songplays' AS table_name, 'user_agent' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(user_agent) > 256) AS over_count, CAST(max(strlen(user_agent)) AS INTEGER) AS max_bytes FROM fact
UNION ALL SELECT 'users' AS table_name, 'first_name' AS column_name, 255 AS width, count(*) FILTER (WHERE strlen(first_name) > 255) AS over_count, CAST(max(strlen(first_name)) AS INTEGER) AS max_bytes FROM users
UNION ALL SELECT 'users' AS table_name, 'last_name' AS column_name, 255 AS width, count(*) FILTER (WHERE strlen(last_name) > 255) AS over_count, CAST(max(strlen(last_name)) AS INTEGER) AS max_bytes FROM users
UNION ALL SELECT 'users' AS table_name, 'gender' AS column_name, 1 AS width, count(*) FILTER (WHERE strlen(gender) > 1) AS over_count, CAST(max(strlen(gender)) AS INTEGER) AS max_bytes FROM users
UNION ALL SELECT 'users' AS table_name, 'level' AS column_name, 20 AS width, count(*) FILTER (WHERE strlen(level) > 20) AS over_count, CAST(max(strlen(level)) AS INTEGER) AS max_bytes FROM users
UNION ALL SELECT 'songs' AS table_name, 'id' AS column_name, 255 AS width, count(*) FILTER (WHERE strlen(id) > 255) AS over_count, CAST(max(strlen(id)) AS INTEGER) AS max_bytes FROM songs
UNION ALL SELECT 'songs' AS table_name, 'title' AS column_name, 1024 AS width, count(*) FILTER (WHERE strlen(title) > 1024) AS over_count, CAST(max(strlen(title)) AS INTEGER) AS max_bytes FROM songs
UNION ALL SELECT 'songs' AS table_name, 'artist_id' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(artist_id) > 256) AS over_count, CAST(max(strlen(artist_id)) AS INTEGER) AS max_bytes FROM songs
UNION ALL SELECT 'artists' AS table_name, 'id' AS column_name, 255 AS width, count(*) FILTER (WHERE strlen(id) > 255) AS over_count, CAST(max(strlen(id)) AS INTEGER) AS max_bytes FROM artists
UNION ALL SELECT 'artists' AS table_name, 'name' AS column_name, 1024 AS width, count(*) FILTER (WHERE strlen(name) > 1024) AS over_count, CAST(max(strlen(name)) AS INTEGER) AS max_bytes FROM artists
UNION ALL SELECT 'artists' AS table_name, 'location' AS column_name, 512 AS width, count(*) FILTER (WHERE strlen(location) > 512) AS over_count, CAST(max(strlen(location)) AS INTEGER) AS max_bytes FROM artists
