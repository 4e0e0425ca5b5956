SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, TRY_CAST(duration AS DECIMAL(9,5)) AS duration
FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file, title NULLS LAST,
             artist_id NULLS LAST, year NULLS LAST, duration NULLS LAST) AS rn
      FROM song_records WHERE song_id IS NOT NULL) WHERE rn = 1
