WITH airports AS (SELECT ident, type, name, TRY_CAST(elevation_ft AS FLOAT) AS elevation_ft, continent, iso_country,
       substring(iso_region, 4, 2) AS iso_region, municipality, gps_code, iata_code, local_code, coordinates
FROM airport_codes WHERE iso_country = 'US' AND contains(type, 'airport') AND local_code IS NOT NULL),
places AS (SELECT CASE WHEN regexp_matches(Latitude, '[SW]$') THEN -1 ELSE 1 END * TRY_CAST(Latitude[:-2] AS DOUBLE) AS latitude, CASE WHEN regexp_matches(Longitude, '[SW]$') THEN -1 ELSE 1 END * TRY_CAST(Longitude[:-2] AS DOUBLE) AS longitude, avg(TRY_CAST(AverageTemperature AS DOUBLE)) AS average_temperature
           FROM city_temperatures WHERE TRY_CAST(AverageTemperature AS DOUBLE) IS NOT NULL GROUP BY ALL),
points AS (SELECT ident, local_code, TRY_CAST(split_part(coordinates, ',', 2) AS DOUBLE) AS y, TRY_CAST(split_part(coordinates, ',', 1) AS DOUBLE) AS x FROM airports),
far AS (SELECT ident, local_code, p.*, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(latitude - y) / 2), 2)
               + cos(radians(y)) * cos(radians(latitude)) * pow(sin(radians(longitude - x) / 2), 2)))) AS km
        FROM points LEFT JOIN places p ON y IS NOT NULL AND x IS NOT NULL)
SELECT ident, local_code, latitude, longitude, km AS distance_km, average_temperature
FROM (SELECT *, row_number() OVER (PARTITION BY ident ORDER BY km, latitude, longitude) AS rn FROM far) WHERE rn = 1
