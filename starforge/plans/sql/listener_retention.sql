WITH weeks AS (SELECT DISTINCT CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END AS u, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
               FROM listen_log WHERE page = 'NextSong' AND CASE WHEN regexp_matches(trim(userId), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(userId) AS BIGINT) END IS NOT NULL),
cohorts AS (SELECT u, min(week) AS cohort_week FROM weeks GROUP BY u),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, any_value(cohort_size) AS cohort_size,
       count(*) AS listeners, count(*) / any_value(cohort_size) AS retention
FROM weeks JOIN cohorts USING (u) JOIN sizes USING (cohort_week) GROUP BY cohort_week, weeks_later
