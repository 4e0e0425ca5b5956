SELECT fields.city AS city, fields.state AS state,
       coalesce(CAST(fields.median_age AS FLOAT), 0) AS median_age,
       coalesce(TRY_CAST(fields.male_population AS INTEGER), 0) AS male_population,
       coalesce(TRY_CAST(fields.female_population AS INTEGER), 0) AS female_population,
       coalesce(TRY_CAST(fields.total_population AS INTEGER), 0) AS total_population,
       coalesce(TRY_CAST(fields.number_of_veterans AS INTEGER), 0) AS number_of_veterans,
       coalesce(TRY_CAST(fields.foreign_born AS INTEGER), 0) AS foreign_born,
       coalesce(CAST(fields.average_household_size AS FLOAT), 0) AS average_household_size,
       fields.state_code AS state_code, fields.race AS race,
       coalesce(TRY_CAST(fields.count AS INTEGER), 0) AS count
FROM city_demographics
