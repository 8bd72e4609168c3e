WITH tracks AS (SELECT artist, song, length, count(*) AS plays FROM listen_events WHERE page = 'NextSong' GROUP BY ALL),
found AS (
  SELECT t.*, c.song_id, c.artist_id, row_number() OVER (
      PARTITION BY t.artist, t.song, t.length
      ORDER BY coalesce(round(abs(c.duration - t.length), 5), 0), c.song_id, c.artist_id) AS pos
  FROM tracks t LEFT JOIN song_catalog c
    ON lower(trim(t.artist)) = lower(trim(c.artist_name)) AND lower(trim(t.song)) = lower(trim(c.title)))
SELECT artist, song, length, plays, song_id, artist_id FROM found WHERE pos = 1
