WITH ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ts, sessionId, itemInSession
             ORDER BY source_file, artist, auth, firstName, gender, lastName, length, level, location, method, page,
             registration, song, status, userAgent, userId) AS rn FROM listen_log) WHERE rn = 1)
SELECT sessionId AS session_id, min(CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END) AS user_id, epoch_ms(min(ts)) AS first_event, epoch_ms(max(ts)) AS last_event,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listened_seconds,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN struct_pack(s := song, a := artist) END) AS distinct_songs
FROM ev GROUP BY sessionId
