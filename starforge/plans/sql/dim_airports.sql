SELECT ident, type, name, TRY_CAST(elevation_ft AS FLOAT) AS elevation_ft, continent, iso_country,
       substring(iso_region, 4, 2) AS iso_region, municipality, gps_code, iata_code, local_code, coordinates
FROM airport_codes WHERE iso_country = 'US' AND contains(type, 'airport') AND local_code IS NOT NULL
