-- Plays, share and rank of each artist per listener.
WITH c AS (SELECT userId, artist, count(*) AS plays FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2)
SELECT userId AS user_id, artist, plays, plays / sum(plays) OVER (PARTITION BY userId) AS share,
  CAST(row_number() OVER (PARTITION BY userId ORDER BY plays DESC, artist) AS INTEGER) AS artist_rank
FROM c
