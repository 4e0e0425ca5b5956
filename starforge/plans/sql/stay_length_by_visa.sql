WITH s AS (SELECT visatype, depdate, depdate - arrdate AS stay FROM arrival_records)
SELECT visatype, count(*) AS records, count(*) FILTER (WHERE stay >= 0) AS stays,
       count(*) FILTER (WHERE stay < 0) AS bad_dates, count(*) FILTER (WHERE depdate IS NULL) AS no_departure,
       avg(stay) FILTER (WHERE stay >= 0) AS mean_stay, max(stay) FILTER (WHERE stay >= 0) AS max_stay
FROM s GROUP BY visatype
