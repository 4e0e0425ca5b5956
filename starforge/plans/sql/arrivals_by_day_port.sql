WITH ca AS (SELECT CAST(trunc(cicid) AS BIGINT) AS cicid, CAST(trunc(i94yr) AS INTEGER) AS i94yr,
       CAST(trunc(i94mon) AS INTEGER) AS i94mon, CAST(trunc(i94cit) AS INTEGER) AS i94cit,
       CAST(trunc(i94res) AS INTEGER) AS i94res, i94port, strftime(DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER), '%Y-%m-%d') AS arrdate,
       CAST(trunc(i94mode) AS INTEGER) AS i94mode, i94addr, strftime(DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER), '%Y-%m-%d') AS depdate,
       CAST(trunc(i94bir) AS INTEGER) AS i94bir, CAST(trunc(i94visa) AS INTEGER) AS i94visa,
       CASE WHEN regexp_matches(trim(dtadfile), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(dtadfile) AS INTEGER) END AS dtadfile, gender, airline, fltno, visatype
FROM arrival_records WHERE i94cit IS NOT NULL AND i94port IS NOT NULL AND i94addr IS NOT NULL)
SELECT arrdate, i94port, count(*) AS arrivals, count(DISTINCT i94cit) AS citizenships,
       count(*) FILTER (WHERE i94mode = 1) AS visitors_by_air
FROM ca GROUP BY arrdate, i94port
