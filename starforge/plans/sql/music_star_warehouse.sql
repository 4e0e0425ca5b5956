SELECT 'staging_songs' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT * FROM song_records)
UNION ALL
SELECT 'staging_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT * FROM listen_log)
UNION ALL
SELECT 'songs' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM song_records WHERE song_id IS NOT NULL)
UNION ALL
SELECT 'artists' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL)
UNION ALL
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT * FROM (SELECT CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level FROM listen_log) WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'time' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT t AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day, CAST(week(t) AS INTEGER) AS week,
       CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year, CAST(dayofweek(t) AS INTEGER) AS weekday
FROM (SELECT DISTINCT make_timestamp(trunc(ts / 1000)::BIGINT * 1000000) AS t FROM listen_log WHERE ts IS NOT NULL))
UNION ALL
SELECT 'songplays' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT e.*, s.song_id, s.artist_id FROM listen_log e JOIN song_records s
  ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration)
