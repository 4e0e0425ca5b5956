WITH RECURSIVE ids AS (SELECT DISTINCT artist_id FROM song_records WHERE artist_id IS NOT NULL),
e AS (SELECT DISTINCT artist_id, lower(regexp_replace(trim(artist_name), '\s+', ' ', 'g')) AS norm
      FROM song_records WHERE artist_id IS NOT NULL),
ne AS (SELECT * FROM e WHERE norm IS NOT NULL AND norm <> ''),
pairs AS (SELECT a.artist_id AS x, b.artist_id AS y FROM ne a JOIN ne b ON a.norm = b.norm
          UNION SELECT artist_id, artist_id FROM ids),
walk(x, y) AS (SELECT x, y FROM pairs UNION SELECT w.x, p.y FROM walk w JOIN pairs p ON w.y = p.x),
comp AS (SELECT x AS artist_id, min(y) AS cluster_id FROM walk GROUP BY x)
SELECT c.artist_id, c.cluster_id, CAST(s.n AS BIGINT) AS cluster_size, CAST(coalesce(m.names, 0) AS BIGINT) AS names
FROM comp c JOIN (SELECT cluster_id, count(*) AS n FROM comp GROUP BY cluster_id) s ON c.cluster_id = s.cluster_id
LEFT JOIN (SELECT c2.cluster_id, count(DISTINCT ne.norm) AS names FROM comp c2 JOIN ne ON c2.artist_id = ne.artist_id
           GROUP BY c2.cluster_id) m ON c.cluster_id = m.cluster_id
