WITH f AS (WITH p AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
m AS (SELECT p.*, s.song_id, s.artist_id FROM p LEFT JOIN song_records s
      ON p.song = s.title AND p.artist = s.artist_name AND trunc(p.length)::BIGINT = trunc(s.duration)::BIGINT)
SELECT md5(CAST(sessionId AS VARCHAR) || strftime(make_timestamp(trunc(ts / 1000)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S'))
         AS songplay_id,
       make_timestamp(trunc(ts / 1000)::BIGINT * 1000000) AS start_time, CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id, level, song_id, artist_id,
       sessionId AS session_id, location, userAgent AS user_agent
FROM m),
s AS (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM song_records WHERE song_id IS NOT NULL),
a AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL),
u AS (SELECT DISTINCT CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level FROM listen_log WHERE page = 'NextSong'),
obs AS (
  SELECT 'songplays_not_empty' AS check_name, (SELECT count(*) FROM f) AS observed, 'gt' AS operator, 0 AS expected
  UNION ALL SELECT 'songs_not_empty', (SELECT count(*) FROM s), 'gt', 0
  UNION ALL SELECT 'artists_not_empty', (SELECT count(*) FROM a), 'gt', 0
  UNION ALL SELECT 'time_not_empty', (SELECT count(*) FROM f), 'gt', 0
  UNION ALL SELECT 'users_not_empty', (SELECT count(*) FROM u), 'gt', 0
  UNION ALL SELECT 'songplay_id_not_null', (SELECT count(*) FROM f WHERE songplay_id IS NULL), 'eq', 0
  UNION ALL SELECT 'song_id_not_null', (SELECT count(*) FROM s WHERE song_id IS NULL), 'eq', 0
  UNION ALL SELECT 'artist_id_not_null', (SELECT count(*) FROM a WHERE artist_id IS NULL), 'eq', 0
  UNION ALL SELECT 'start_time_not_null', (SELECT count(*) FROM f WHERE start_time IS NULL), 'eq', 0
  UNION ALL SELECT 'user_id_not_null', (SELECT count(*) FROM u WHERE user_id IS NULL), 'eq', 0)
SELECT check_name, CAST(observed AS BIGINT) AS observed, operator, CAST(expected AS BIGINT) AS expected,
       CASE operator WHEN 'gt' THEN observed > expected ELSE observed = expected END AS passed
FROM obs
