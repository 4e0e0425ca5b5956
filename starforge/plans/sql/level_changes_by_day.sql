WITH runs AS (WITH ev AS (SELECT CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id, level, ts, sessionId, itemInSession FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ts, sessionId, itemInSession
             ORDER BY source_file, artist, auth, firstName, gender, lastName, length, level, location, method, page,
             registration, song, status, userAgent, userId) AS rn FROM listen_log) WHERE rn = 1)),
e AS (SELECT * FROM ev WHERE user_id IS NOT NULL AND level IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(level) OVER w IS DISTINCT FROM level THEN 1 ELSE 0 END AS new_run
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession)),
g AS (SELECT *, sum(new_run) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM f),
runs AS (SELECT user_id, run, any_value(level) AS level, min(ts) AS first_ts, count(*) AS events FROM g GROUP BY user_id, run)
SELECT user_id, level, epoch_ms(first_ts) AS valid_from,
       epoch_ms(lead(first_ts) OVER (PARTITION BY user_id ORDER BY run)) AS valid_to, events
FROM runs),
c AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY valid_from, level) AS from_level FROM runs)
SELECT CAST(valid_from AS DATE) AS day, from_level, level AS to_level, count(*) AS changes,
       count(DISTINCT user_id) AS users
FROM c WHERE from_level IS NOT NULL GROUP BY ALL
