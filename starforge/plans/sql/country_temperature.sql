SELECT Country AS country, avg(TRY_CAST(AverageTemperature AS DOUBLE)) AS average_temperature,
       arg_min(Latitude, struct_pack(a := dt, b := City, c := Latitude, d := Longitude)) AS latitude,
       arg_min(Longitude, struct_pack(a := dt, b := City, c := Latitude, d := Longitude)) AS longitude
FROM city_temperatures WHERE AverageTemperature IS NOT NULL GROUP BY Country
