WITH d AS (SELECT fields.city AS city, fields.state AS state,
       coalesce(CAST(fields.median_age AS FLOAT), 0) AS median_age,
       coalesce(TRY_CAST(fields.male_population AS INTEGER), 0) AS male_population,
       coalesce(TRY_CAST(fields.female_population AS INTEGER), 0) AS female_population,
       coalesce(TRY_CAST(fields.total_population AS INTEGER), 0) AS total_population,
       coalesce(TRY_CAST(fields.number_of_veterans AS INTEGER), 0) AS number_of_veterans,
       coalesce(TRY_CAST(fields.foreign_born AS INTEGER), 0) AS foreign_born,
       coalesce(CAST(fields.average_household_size AS FLOAT), 0) AS average_household_size,
       fields.state_code AS state_code, fields.race AS race,
       coalesce(TRY_CAST(fields.count AS INTEGER), 0) AS count, recordid FROM city_demographics),
c AS (SELECT city, state, state_code,
             arg_min(median_age, recordid) AS median_age, arg_min(male_population, recordid) AS male_population,
             arg_min(female_population, recordid) AS female_population,
             arg_min(total_population, recordid) AS total_population,
             arg_min(number_of_veterans, recordid) AS number_of_veterans,
             arg_min(foreign_born, recordid) AS foreign_born,
             arg_min(average_household_size, recordid) AS average_household_size,
             sum(count) FILTER (WHERE race = 'Hispanic or Latino') AS hispanic_or_latino,
             sum(count) FILTER (WHERE race = 'White') AS white,
             sum(count) FILTER (WHERE race = 'Asian') AS asian,
             sum(count) FILTER (WHERE race = 'Black or African-American') AS black_or_african_american,
             sum(count) FILTER (WHERE race = 'American Indian and Alaska Native') AS american_indian_and_alaska_native
      FROM d WHERE city IS NOT NULL AND state IS NOT NULL AND state_code IS NOT NULL GROUP BY city, state, state_code)
SELECT state_code, state, avg(CAST(median_age AS DOUBLE)) AS median_age,
       CAST(sum(male_population) AS BIGINT) AS male_population, CAST(sum(female_population) AS BIGINT) AS female_population,
       CAST(sum(total_population) AS BIGINT) AS total_population,
       CAST(sum(number_of_veterans) AS BIGINT) AS number_of_veterans,
       avg(CAST(average_household_size AS DOUBLE)) AS average_household_size,
       CAST(sum(foreign_born) AS BIGINT) AS foreign_born,
       CAST(sum(hispanic_or_latino) AS BIGINT) AS hispanic_or_latino,
       CAST(sum(american_indian_and_alaska_native) AS BIGINT) AS american_indian_and_alaska_native,
       CAST(sum(black_or_african_american) AS BIGINT) AS black_or_african_american,
       CAST(sum(white) AS BIGINT) AS white, CAST(sum(asian) AS BIGINT) AS asian
FROM c GROUP BY state, state_code
