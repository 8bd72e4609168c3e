-- Seven present, empty tables.
SELECT * FROM (VALUES ('stg_events', true, 0), ('stg_songs', true, 0), ('time', true, 0), ('artists', true, 0),
  ('songs', true, 0), ('users', true, 0), ('songplays', true, 0)) t(table_name, present, row_count)
