WITH songs AS (SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, TRY_CAST(duration AS DECIMAL(9,5)) AS duration
FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file, title NULLS LAST,
             artist_id NULLS LAST, year NULLS LAST, duration NULLS LAST) AS rn
      FROM song_records WHERE song_id IS NOT NULL) WHERE rn = 1),
artists AS (SELECT artist_id, artist_name AS name, artist_location AS location,
       TRY_CAST(artist_latitude AS DECIMAL(8,5)) AS latitude, TRY_CAST(artist_longitude AS DECIMAL(10,5)) AS longitude
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_id NULLS LAST, source_file,
             artist_name, artist_location, artist_latitude, artist_longitude) AS rn
      FROM song_records WHERE artist_id IS NOT NULL) WHERE rn = 1),
ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ts, sessionId, itemInSession
             ORDER BY source_file, artist, auth, firstName, gender, lastName, length, level, location, method, page,
             registration, song, status, userAgent, userId) AS rn FROM listen_log WHERE page = 'NextSong') WHERE rn = 1),
cand AS (SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id
         FROM songs s JOIN artists a ON s.artist_id = a.artist_id GROUP BY s.title, a.name, s.duration),
best AS (SELECT c.title, c.name, c.duration, c.song_id, s.artist_id FROM cand c JOIN songs s ON c.song_id = s.song_id),
facts AS (SELECT ev.*, epoch_ms(ev.ts) AS start_time, CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id, b.song_id, b.artist_id
          FROM ev LEFT JOIN best b ON ev.song = b.title AND ev.artist = b.name
                                  AND TRY_CAST(ev.length AS DECIMAL(9,5)) = b.duration)
SELECT f.artist_id, any_value(a.name) AS name, count(*) AS plays, count(DISTINCT f.user_id) AS listeners,
       count(*) FILTER (WHERE f.level = 'paid') AS paid_plays
FROM facts f LEFT JOIN artists a ON f.artist_id = a.artist_id WHERE f.artist_id IS NOT NULL GROUP BY f.artist_id
