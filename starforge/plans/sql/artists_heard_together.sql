WITH heard AS (SELECT DISTINCT sessionId AS s, lower(regexp_replace(regexp_replace(artist, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g')) AS artist FROM listen_log WHERE page = 'NextSong' AND artist IS NOT NULL),
named AS (SELECT * FROM heard WHERE artist <> ''),
sizes AS (SELECT artist, count(*) AS n FROM named GROUP BY artist),
pairs AS (SELECT a.artist, b.artist AS partner, count(*) AS shared FROM named a JOIN named b ON a.s = b.s AND a.artist <> b.artist GROUP BY ALL),
scored AS (SELECT p.artist, partner, shared, shared / (x.n + y.n - shared) AS similarity
           FROM pairs p JOIN sizes x ON p.artist = x.artist JOIN sizes y ON p.partner = y.artist),
ranked AS (SELECT *, row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, shared DESC, partner) AS rank FROM scored)
SELECT artist, CAST(rank AS INTEGER) AS rank, partner, shared AS shared_sessions, similarity FROM ranked WHERE rank <= 10
