WITH h AS (SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song,
       CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS userId, source_file, ts FROM listen_log WHERE artist IS NOT NULL AND artist <> ''),
busiest AS (SELECT sessionId, min(itemInSession) AS item, min(userId) AS uid FROM h GROUP BY sessionId
            ORDER BY count(*) DESC, sessionId LIMIT 1),
title AS (SELECT song FROM h WHERE userId IS NOT NULL GROUP BY song ORDER BY count(DISTINCT userId) DESC, song LIMIT 1)
SELECT artist, song AS song_title, length AS song_length FROM (
  SELECT h.*, row_number() OVER (ORDER BY source_file DESC, ts DESC) AS rn FROM h, busiest b
  WHERE h.sessionId = b.sessionId AND h.itemInSession = b.item) WHERE rn = 1
