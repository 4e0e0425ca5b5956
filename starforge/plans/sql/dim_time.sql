SELECT t AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day, CAST(week(t) AS INTEGER) AS week,
       CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year, CAST(isodow(t) - 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS t FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL)
