WITH asked AS (SELECT song, artist, length, count(DISTINCT (ts, sessionId, itemInSession)) AS plays FROM listen_log
               WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
                 AND NOT EXISTS (SELECT 1 FROM song_records r WHERE r.title = song AND r.artist_name = artist AND r.duration = length)
               GROUP BY song, artist, length),
known AS (SELECT song_id, duration, lower(regexp_replace(regexp_replace(title, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g')) AS t, lower(regexp_replace(regexp_replace(artist_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g')) AS n FROM song_records
          WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL)
SELECT song, artist, length, any_value(plays) AS plays, arg_min(song_id, (abs(duration - length), song_id)) AS song_id,
       min(abs(duration - length)) AS seconds_off
FROM asked JOIN known ON lower(regexp_replace(regexp_replace(song, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g')) = t AND lower(regexp_replace(regexp_replace(artist, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g')) = n GROUP BY song, artist, length
