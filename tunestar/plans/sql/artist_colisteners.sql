-- For each artist, the five artists sharing most listeners, with Jaccard overlap.
WITH ua AS (SELECT DISTINCT userId, artist FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND artist IS NOT NULL),
n AS (SELECT artist, count(*) AS n FROM ua GROUP BY artist),
p AS (SELECT a.artist, b.artist AS other_artist, count(*) AS shared FROM ua a JOIN ua b ON a.userId = b.userId AND a.artist <> b.artist GROUP BY 1, 2),
j AS (SELECT p.*, shared / (na.n + nb.n - shared) AS jaccard FROM p JOIN n na ON na.artist = p.artist JOIN n nb ON nb.artist = p.other_artist),
r AS (SELECT *, row_number() OVER (PARTITION BY artist ORDER BY shared DESC, other_artist) AS rank FROM j)
SELECT artist, CAST(rank AS INTEGER) AS rank, other_artist, shared, jaccard FROM r WHERE rank <= 5
