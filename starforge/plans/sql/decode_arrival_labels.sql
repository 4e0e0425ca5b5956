WITH l AS (SELECT list_name, code, min(trim(label)) AS label FROM code_labels GROUP BY list_name, code)
SELECT a.cicid, c.label AS citizenship, p.label AS port, m.label AS mode, coalesce(s.label, 'other') AS state,
       v.label AS visa
FROM arrival_records a
LEFT JOIN l c ON c.list_name = 'country' AND c.code = CAST(CAST(trunc(a.i94cit) AS BIGINT) AS VARCHAR)
LEFT JOIN l p ON p.list_name = 'port' AND p.code = a.i94port
LEFT JOIN l m ON m.list_name = 'mode' AND m.code = CAST(CAST(trunc(a.i94mode) AS BIGINT) AS VARCHAR)
LEFT JOIN l s ON s.list_name = 'state' AND s.code = a.i94addr
LEFT JOIN l v ON v.list_name = 'visa' AND v.code = CAST(CAST(trunc(a.i94visa) AS BIGINT) AS VARCHAR)
