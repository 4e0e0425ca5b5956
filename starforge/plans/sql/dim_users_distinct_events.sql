SELECT DISTINCT * FROM (SELECT CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level FROM listen_log) WHERE user_id IS NOT NULL
