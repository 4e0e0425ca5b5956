SELECT artist_id, artist_name AS name, artist_location AS location,
       TRY_CAST(artist_latitude AS DECIMAL(8,5)) AS latitude, TRY_CAST(artist_longitude AS DECIMAL(10,5)) AS longitude
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_id NULLS LAST, source_file,
             artist_name, artist_location, artist_latitude, artist_longitude) AS rn
      FROM song_records WHERE artist_id IS NOT NULL) WHERE rn = 1
