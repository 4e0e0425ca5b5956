WITH h AS (SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song,
       CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS userId, source_file, ts FROM listen_log WHERE artist IS NOT NULL AND artist <> '')
SELECT 'session_history' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM
  (SELECT DISTINCT sessionId, itemInSession FROM h WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL)
UNION ALL
SELECT 'user_history', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT userId, sessionId, itemInSession FROM h
  WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND itemInSession IS NOT NULL)
UNION ALL
SELECT 'song_history', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT song, userId FROM h
  WHERE song IS NOT NULL AND userId IS NOT NULL)
