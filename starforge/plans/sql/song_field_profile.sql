SELECT 'num_songs' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE num_songs IS NOT NULL AND num_songs <> 0) AS BIGINT) AS count,
       CAST(floor(avg(length(CAST(num_songs AS VARCHAR))) FILTER (WHERE num_songs IS NOT NULL AND num_songs <> 0)) AS BIGINT) AS mean,
       CAST(max(length(CAST(num_songs AS VARCHAR))) FILTER (WHERE num_songs IS NOT NULL AND num_songs <> 0) AS INTEGER) AS max,
       CAST(min(length(CAST(num_songs AS VARCHAR))) FILTER (WHERE num_songs IS NOT NULL AND num_songs <> 0) AS INTEGER) AS min
FROM song_records
UNION ALL
SELECT 'artist_id' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE artist_id IS NOT NULL AND artist_id <> '') AS BIGINT) AS count,
       CAST(floor(avg(length(artist_id)) FILTER (WHERE artist_id IS NOT NULL AND artist_id <> '')) AS BIGINT) AS mean,
       CAST(max(length(artist_id)) FILTER (WHERE artist_id IS NOT NULL AND artist_id <> '') AS INTEGER) AS max,
       CAST(min(length(artist_id)) FILTER (WHERE artist_id IS NOT NULL AND artist_id <> '') AS INTEGER) AS min
FROM song_records
UNION ALL
SELECT 'artist_latitude' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE artist_latitude IS NOT NULL AND artist_latitude <> 0) AS BIGINT) AS count,
       CAST(floor(avg(length(CAST(artist_latitude AS VARCHAR))) FILTER (WHERE artist_latitude IS NOT NULL AND artist_latitude <> 0)) AS BIGINT) AS mean,
       CAST(max(length(CAST(artist_latitude AS VARCHAR))) FILTER (WHERE artist_latitude IS NOT NULL AND artist_latitude <> 0) AS INTEGER) AS max,
       CAST(min(length(CAST(artist_latitude AS VARCHAR))) FILTER (WHERE artist_latitude IS NOT NULL AND artist_latitude <> 0) AS INTEGER) AS min
FROM song_records
UNION ALL
SELECT 'artist_longitude' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE artist_longitude IS NOT NULL AND artist_longitude <> 0) AS BIGINT) AS count,
       CAST(floor(avg(length(CAST(artist_longitude AS VARCHAR))) FILTER (WHERE artist_longitude IS NOT NULL AND artist_longitude <> 0)) AS BIGINT) AS mean,
       CAST(max(length(CAST(artist_longitude AS VARCHAR))) FILTER (WHERE artist_longitude IS NOT NULL AND artist_longitude <> 0) AS INTEGER) AS max,
       CAST(min(length(CAST(artist_longitude AS VARCHAR))) FILTER (WHERE artist_longitude IS NOT NULL AND artist_longitude <> 0) AS INTEGER) AS min
FROM song_records
UNION ALL
SELECT 'artist_location' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE artist_location IS NOT NULL AND artist_location <> '') AS BIGINT) AS count,
       CAST(floor(avg(length(artist_location)) FILTER (WHERE artist_location IS NOT NULL AND artist_location <> '')) AS BIGINT) AS mean,
       CAST(max(length(artist_location)) FILTER (WHERE artist_location IS NOT NULL AND artist_location <> '') AS INTEGER) AS max,
       CAST(min(length(artist_location)) FILTER (WHERE artist_location IS NOT NULL AND artist_location <> '') AS INTEGER) AS min
FROM song_records
UNION ALL
SELECT 'artist_name' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE artist_name IS NOT NULL AND artist_name <> '') AS BIGINT) AS count,
       CAST(floor(avg(length(artist_name)) FILTER (WHERE artist_name IS NOT NULL AND artist_name <> '')) AS BIGINT) AS mean,
       CAST(max(length(artist_name)) FILTER (WHERE artist_name IS NOT NULL AND artist_name <> '') AS INTEGER) AS max,
       CAST(min(length(artist_name)) FILTER (WHERE artist_name IS NOT NULL AND artist_name <> '') AS INTEGER) AS min
FROM song_records
UNION ALL
SELECT 'song_id' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE song_id IS NOT NULL AND song_id <> '') AS BIGINT) AS count,
       CAST(floor(avg(length(song_id)) FILTER (WHERE song_id IS NOT NULL AND song_id <> '')) AS BIGINT) AS mean,
       CAST(max(length(song_id)) FILTER (WHERE song_id IS NOT NULL AND song_id <> '') AS INTEGER) AS max,
       CAST(min(length(song_id)) FILTER (WHERE song_id IS NOT NULL AND song_id <> '') AS INTEGER) AS min
FROM song_records
UNION ALL
SELECT 'title' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE title IS NOT NULL AND title <> '') AS BIGINT) AS count,
       CAST(floor(avg(length(title)) FILTER (WHERE title IS NOT NULL AND title <> '')) AS BIGINT) AS mean,
       CAST(max(length(title)) FILTER (WHERE title IS NOT NULL AND title <> '') AS INTEGER) AS max,
       CAST(min(length(title)) FILTER (WHERE title IS NOT NULL AND title <> '') AS INTEGER) AS min
FROM song_records
UNION ALL
SELECT 'duration' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE duration IS NOT NULL AND duration <> 0) AS BIGINT) AS count,
       CAST(floor(avg(length(CAST(duration AS VARCHAR))) FILTER (WHERE duration IS NOT NULL AND duration <> 0)) AS BIGINT) AS mean,
       CAST(max(length(CAST(duration AS VARCHAR))) FILTER (WHERE duration IS NOT NULL AND duration <> 0) AS INTEGER) AS max,
       CAST(min(length(CAST(duration AS VARCHAR))) FILTER (WHERE duration IS NOT NULL AND duration <> 0) AS INTEGER) AS min
FROM song_records
UNION ALL
SELECT 'year' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE year IS NOT NULL AND length(CAST(year AS VARCHAR)) = 4) AS BIGINT) AS count,
       CAST(floor(avg(length(CAST(year AS VARCHAR))) FILTER (WHERE year IS NOT NULL AND length(CAST(year AS VARCHAR)) = 4)) AS BIGINT) AS mean,
       CAST(max(length(CAST(year AS VARCHAR))) FILTER (WHERE year IS NOT NULL AND length(CAST(year AS VARCHAR)) = 4) AS INTEGER) AS max,
       CAST(min(length(CAST(year AS VARCHAR))) FILTER (WHERE year IS NOT NULL AND length(CAST(year AS VARCHAR)) = 4) AS INTEGER) AS min
FROM song_records
