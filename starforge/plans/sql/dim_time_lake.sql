SELECT t AS start_time, CAST(floor(ts / 1000)::BIGINT AS VARCHAR) AS epoch_seconds,
       CASE WHEN ts % 1000 = 0 THEN strftime(t, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(t, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(ts % 1000 AS VARCHAR), 3, '0') || '000' END
         AS start_time_text,
       CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day, CAST(week(t) AS INTEGER) AS week,
       CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year
FROM (SELECT DISTINCT ts, epoch_ms(ts) AS t FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL)
