WITH f AS (WITH p AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
m AS (SELECT p.*, s.song_id, s.artist_id FROM p LEFT JOIN song_records s
      ON p.song = s.title AND p.artist = s.artist_name AND trunc(p.length)::BIGINT = trunc(s.duration)::BIGINT)
SELECT md5(CAST(sessionId AS VARCHAR) || strftime(make_timestamp(trunc(ts / 1000)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S'))
         AS songplay_id,
       make_timestamp(trunc(ts / 1000)::BIGINT * 1000000) AS start_time, CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id, level, song_id, artist_id,
       sessionId AS session_id, location, userAgent AS user_agent
FROM m)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM f
