SELECT 'songplays' AS table_name, 'key_null' AS rule, 'songplay_id' AS column_name, CAST(count(*) FILTER (WHERE songplay_id IS NULL) AS BIGINT) AS violations FROM (SELECT e.level, e.location, e.userAgent AS user_agent, s.song_id, s.artist_id, 1 AS songplay_id FROM listen_log e JOIN song_records s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration)
UNION ALL
SELECT 'songplays', 'too_long', 'level', CAST(count(*) FILTER (WHERE strlen(level) > 256) AS BIGINT) FROM (SELECT e.level, e.location, e.userAgent AS user_agent, s.song_id, s.artist_id, 1 AS songplay_id FROM listen_log e JOIN song_records s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration)
UNION ALL
SELECT 'songplays', 'too_long', 'song_id', CAST(count(*) FILTER (WHERE strlen(song_id) > 256) AS BIGINT) FROM (SELECT e.level, e.location, e.userAgent AS user_agent, s.song_id, s.artist_id, 1 AS songplay_id FROM listen_log e JOIN song_records s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration)
UNION ALL
SELECT 'songplays', 'too_long', 'artist_id', CAST(count(*) FILTER (WHERE strlen(artist_id) > 256) AS BIGINT) FROM (SELECT e.level, e.location, e.userAgent AS user_agent, s.song_id, s.artist_id, 1 AS songplay_id FROM listen_log e JOIN song_records s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration)
UNION ALL
SELECT 'songplays', 'too_long', 'location', CAST(count(*) FILTER (WHERE strlen(location) > 256) AS BIGINT) FROM (SELECT e.level, e.location, e.userAgent AS user_agent, s.song_id, s.artist_id, 1 AS songplay_id FROM listen_log e JOIN song_records s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration)
UNION ALL
SELECT 'songplays', 'too_long', 'user_agent', CAST(count(*) FILTER (WHERE strlen(user_agent) > 256) AS BIGINT) FROM (SELECT e.level, e.location, e.userAgent AS user_agent, s.song_id, s.artist_id, 1 AS songplay_id FROM listen_log e JOIN song_records s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration)
UNION ALL
SELECT 'songplays', 'key_repeat', 'songplay_id', CAST(0 AS BIGINT)
UNION ALL
SELECT 'users' AS table_name, 'key_null' AS rule, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM (SELECT CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level FROM listen_log) WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'users', 'too_long', 'first_name', CAST(count(*) FILTER (WHERE strlen(first_name) > 256) AS BIGINT) FROM (SELECT DISTINCT * FROM (SELECT CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level FROM listen_log) WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'users', 'too_long', 'last_name', CAST(count(*) FILTER (WHERE strlen(last_name) > 256) AS BIGINT) FROM (SELECT DISTINCT * FROM (SELECT CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level FROM listen_log) WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'users', 'too_long', 'gender', CAST(count(*) FILTER (WHERE strlen(gender) > 256) AS BIGINT) FROM (SELECT DISTINCT * FROM (SELECT CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level FROM listen_log) WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'users', 'too_long', 'level', CAST(count(*) FILTER (WHERE strlen(level) > 256) AS BIGINT) FROM (SELECT DISTINCT * FROM (SELECT CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level FROM listen_log) WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'users', 'key_repeat', 'user_id', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT user_id, count(*) AS n FROM (SELECT DISTINCT * FROM (SELECT CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level FROM listen_log) WHERE user_id IS NOT NULL) WHERE user_id IS NOT NULL GROUP BY user_id)
UNION ALL
SELECT 'songs' AS table_name, 'key_null' AS rule, 'song_id' AS column_name, CAST(count(*) FILTER (WHERE song_id IS NULL) AS BIGINT) AS violations FROM (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM song_records WHERE song_id IS NOT NULL)
UNION ALL
SELECT 'songs', 'too_long', 'song_id', CAST(count(*) FILTER (WHERE strlen(song_id) > 256) AS BIGINT) FROM (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM song_records WHERE song_id IS NOT NULL)
UNION ALL
SELECT 'songs', 'too_long', 'title', CAST(count(*) FILTER (WHERE strlen(title) > 256) AS BIGINT) FROM (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM song_records WHERE song_id IS NOT NULL)
UNION ALL
SELECT 'songs', 'too_long', 'artist_id', CAST(count(*) FILTER (WHERE strlen(artist_id) > 256) AS BIGINT) FROM (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM song_records WHERE song_id IS NOT NULL)
UNION ALL
SELECT 'songs', 'precision', 'duration', CAST(count(*) FILTER (WHERE duration IS NOT NULL AND TRY_CAST(round(duration, 5) AS DECIMAL(9,5)) IS NULL) AS BIGINT) FROM (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM song_records WHERE song_id IS NOT NULL)
UNION ALL
SELECT 'songs', 'key_repeat', 'song_id', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT song_id, count(*) AS n FROM (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM song_records WHERE song_id IS NOT NULL) WHERE song_id IS NOT NULL GROUP BY song_id)
UNION ALL
SELECT 'artists' AS table_name, 'key_null' AS rule, 'artist_id' AS column_name, CAST(count(*) FILTER (WHERE artist_id IS NULL) AS BIGINT) AS violations FROM (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL)
UNION ALL
SELECT 'artists', 'too_long', 'artist_id', CAST(count(*) FILTER (WHERE strlen(artist_id) > 256) AS BIGINT) FROM (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL)
UNION ALL
SELECT 'artists', 'too_long', 'name', CAST(count(*) FILTER (WHERE strlen(name) > 256) AS BIGINT) FROM (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL)
UNION ALL
SELECT 'artists', 'too_long', 'location', CAST(count(*) FILTER (WHERE strlen(location) > 256) AS BIGINT) FROM (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL)
UNION ALL
SELECT 'artists', 'precision', 'latitude', CAST(count(*) FILTER (WHERE latitude IS NOT NULL AND TRY_CAST(round(latitude, 5) AS DECIMAL(8,5)) IS NULL) AS BIGINT) FROM (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL)
UNION ALL
SELECT 'artists', 'precision', 'longitude', CAST(count(*) FILTER (WHERE longitude IS NOT NULL AND TRY_CAST(round(longitude, 5) AS DECIMAL(10,5)) IS NULL) AS BIGINT) FROM (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL)
UNION ALL
SELECT 'artists', 'key_repeat', 'artist_id', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT artist_id, count(*) AS n FROM (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL) WHERE artist_id IS NOT NULL GROUP BY artist_id)
UNION ALL
SELECT 'time' AS table_name, 'key_null' AS rule, 'start_time' AS column_name, CAST(count(*) FILTER (WHERE start_time IS NULL) AS BIGINT) AS violations FROM (SELECT t AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day, CAST(week(t) AS INTEGER) AS week,
       CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year, CAST(dayofweek(t) AS INTEGER) AS weekday
FROM (SELECT DISTINCT make_timestamp(trunc(ts / 1000)::BIGINT * 1000000) AS t FROM listen_log WHERE ts IS NOT NULL))
UNION ALL
SELECT 'time', 'key_repeat', 'start_time', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT start_time, count(*) AS n FROM (SELECT t AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day, CAST(week(t) AS INTEGER) AS week,
       CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year, CAST(dayofweek(t) AS INTEGER) AS weekday
FROM (SELECT DISTINCT make_timestamp(trunc(ts / 1000)::BIGINT * 1000000) AS t FROM listen_log WHERE ts IS NOT NULL)) WHERE start_time IS NOT NULL GROUP BY start_time)
