SELECT 'songs' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, TRY_CAST(duration AS DECIMAL(9,5)) AS duration
FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file, title NULLS LAST,
             artist_id NULLS LAST, year NULLS LAST, duration NULLS LAST) AS rn
      FROM song_records WHERE song_id IS NOT NULL) WHERE rn = 1)
UNION ALL
SELECT 'artists' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT artist_id, artist_name AS name, artist_location AS location,
       TRY_CAST(artist_latitude AS DECIMAL(8,5)) AS latitude, TRY_CAST(artist_longitude AS DECIMAL(10,5)) AS longitude
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_id NULLS LAST, source_file,
             artist_name, artist_location, artist_latitude, artist_longitude) AS rn
      FROM song_records WHERE artist_id IS NOT NULL) WHERE rn = 1)
UNION ALL
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (WITH p AS (SELECT *, CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id FROM listen_log WHERE page = 'NextSong'),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, source_file,
                                   firstName, lastName, gender) AS f,
                row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
                                   source_file DESC, level DESC) AS l
      FROM p WHERE user_id IS NOT NULL)
SELECT a.user_id, a.firstName AS first_name, a.lastName AS last_name, a.gender, b.level
FROM r a JOIN r b ON a.user_id = b.user_id AND a.f = 1 AND b.l = 1)
UNION ALL
SELECT 'time' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT t AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day, CAST(week(t) AS INTEGER) AS week,
       CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year, CAST(isodow(t) - 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS t FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL))
UNION ALL
SELECT 'songplays' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT ts, sessionId, itemInSession FROM listen_log WHERE page = 'NextSong')
