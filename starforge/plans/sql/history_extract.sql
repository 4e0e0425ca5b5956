SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM (SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song,
       CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS userId, source_file, ts FROM listen_log WHERE artist IS NOT NULL AND artist <> '')
