SELECT 'songs' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM song_records WHERE song_id IS NOT NULL)
UNION ALL
SELECT 'artists' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL)
UNION ALL
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level FROM listen_log WHERE page = 'NextSong')
UNION ALL
SELECT 'time' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (WITH p AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
m AS (SELECT p.*, s.song_id, s.artist_id FROM p LEFT JOIN song_records s
      ON p.song = s.title AND p.artist = s.artist_name AND trunc(p.length)::BIGINT = trunc(s.duration)::BIGINT)
SELECT md5(CAST(sessionId AS VARCHAR) || strftime(make_timestamp(trunc(ts / 1000)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S'))
         AS songplay_id,
       make_timestamp(trunc(ts / 1000)::BIGINT * 1000000) AS start_time, CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id, level, song_id, artist_id,
       sessionId AS session_id, location, userAgent AS user_agent
FROM m)
UNION ALL
SELECT 'songplays' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (WITH p AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
m AS (SELECT p.*, s.song_id, s.artist_id FROM p LEFT JOIN song_records s
      ON p.song = s.title AND p.artist = s.artist_name AND trunc(p.length)::BIGINT = trunc(s.duration)::BIGINT)
SELECT md5(CAST(sessionId AS VARCHAR) || strftime(make_timestamp(trunc(ts / 1000)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S'))
         AS songplay_id,
       make_timestamp(trunc(ts / 1000)::BIGINT * 1000000) AS start_time, CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id, level, song_id, artist_id,
       sessionId AS session_id, location, userAgent AS user_agent
FROM m)
