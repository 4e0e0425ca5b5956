WITH p AS (SELECT *, CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id FROM listen_log WHERE page = 'NextSong'),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, source_file,
                                   firstName, lastName, gender) AS f,
                row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
                                   source_file DESC, level DESC) AS l
      FROM p WHERE user_id IS NOT NULL)
SELECT a.user_id, a.firstName AS first_name, a.lastName AS last_name, a.gender, b.level
FROM r a JOIN r b ON a.user_id = b.user_id AND a.f = 1 AND b.l = 1
