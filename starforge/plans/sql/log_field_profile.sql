SELECT 'artist' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE artist IS NOT NULL AND artist <> '') AS BIGINT) AS count,
       CAST(floor(avg(length(artist)) FILTER (WHERE artist IS NOT NULL AND artist <> '')) AS BIGINT) AS mean,
       CAST(max(length(artist)) FILTER (WHERE artist IS NOT NULL AND artist <> '') AS INTEGER) AS max,
       CAST(min(length(artist)) FILTER (WHERE artist IS NOT NULL AND artist <> '') AS INTEGER) AS min
FROM listen_log
UNION ALL
SELECT 'auth' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE auth IS NOT NULL AND auth <> '') AS BIGINT) AS count,
       CAST(floor(avg(length(auth)) FILTER (WHERE auth IS NOT NULL AND auth <> '')) AS BIGINT) AS mean,
       CAST(max(length(auth)) FILTER (WHERE auth IS NOT NULL AND auth <> '') AS INTEGER) AS max,
       CAST(min(length(auth)) FILTER (WHERE auth IS NOT NULL AND auth <> '') AS INTEGER) AS min
FROM listen_log
UNION ALL
SELECT 'firstName' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE firstName IS NOT NULL AND firstName <> '') AS BIGINT) AS count,
       CAST(floor(avg(length(firstName)) FILTER (WHERE firstName IS NOT NULL AND firstName <> '')) AS BIGINT) AS mean,
       CAST(max(length(firstName)) FILTER (WHERE firstName IS NOT NULL AND firstName <> '') AS INTEGER) AS max,
       CAST(min(length(firstName)) FILTER (WHERE firstName IS NOT NULL AND firstName <> '') AS INTEGER) AS min
FROM listen_log
UNION ALL
SELECT 'gender' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE gender IS NOT NULL AND gender <> '') AS BIGINT) AS count,
       CAST(floor(avg(length(gender)) FILTER (WHERE gender IS NOT NULL AND gender <> '')) AS BIGINT) AS mean,
       CAST(max(length(gender)) FILTER (WHERE gender IS NOT NULL AND gender <> '') AS INTEGER) AS max,
       CAST(min(length(gender)) FILTER (WHERE gender IS NOT NULL AND gender <> '') AS INTEGER) AS min
FROM listen_log
UNION ALL
SELECT 'itemInSession' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE itemInSession IS NOT NULL AND itemInSession <> 0) AS BIGINT) AS count,
       CAST(floor(avg(length(CAST(itemInSession AS VARCHAR))) FILTER (WHERE itemInSession IS NOT NULL AND itemInSession <> 0)) AS BIGINT) AS mean,
       CAST(max(length(CAST(itemInSession AS VARCHAR))) FILTER (WHERE itemInSession IS NOT NULL AND itemInSession <> 0) AS INTEGER) AS max,
       CAST(min(length(CAST(itemInSession AS VARCHAR))) FILTER (WHERE itemInSession IS NOT NULL AND itemInSession <> 0) AS INTEGER) AS min
FROM listen_log
UNION ALL
SELECT 'lastName' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE lastName IS NOT NULL AND lastName <> '') AS BIGINT) AS count,
       CAST(floor(avg(length(lastName)) FILTER (WHERE lastName IS NOT NULL AND lastName <> '')) AS BIGINT) AS mean,
       CAST(max(length(lastName)) FILTER (WHERE lastName IS NOT NULL AND lastName <> '') AS INTEGER) AS max,
       CAST(min(length(lastName)) FILTER (WHERE lastName IS NOT NULL AND lastName <> '') AS INTEGER) AS min
FROM listen_log
UNION ALL
SELECT 'length' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE length IS NOT NULL AND length <> 0) AS BIGINT) AS count,
       CAST(floor(avg(length(CAST(length AS VARCHAR))) FILTER (WHERE length IS NOT NULL AND length <> 0)) AS BIGINT) AS mean,
       CAST(max(length(CAST(length AS VARCHAR))) FILTER (WHERE length IS NOT NULL AND length <> 0) AS INTEGER) AS max,
       CAST(min(length(CAST(length AS VARCHAR))) FILTER (WHERE length IS NOT NULL AND length <> 0) AS INTEGER) AS min
FROM listen_log
UNION ALL
SELECT 'level' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE level IS NOT NULL AND level <> '') AS BIGINT) AS count,
       CAST(floor(avg(length(level)) FILTER (WHERE level IS NOT NULL AND level <> '')) AS BIGINT) AS mean,
       CAST(max(length(level)) FILTER (WHERE level IS NOT NULL AND level <> '') AS INTEGER) AS max,
       CAST(min(length(level)) FILTER (WHERE level IS NOT NULL AND level <> '') AS INTEGER) AS min
FROM listen_log
UNION ALL
SELECT 'location' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE location IS NOT NULL AND location <> '') AS BIGINT) AS count,
       CAST(floor(avg(length(location)) FILTER (WHERE location IS NOT NULL AND location <> '')) AS BIGINT) AS mean,
       CAST(max(length(location)) FILTER (WHERE location IS NOT NULL AND location <> '') AS INTEGER) AS max,
       CAST(min(length(location)) FILTER (WHERE location IS NOT NULL AND location <> '') AS INTEGER) AS min
FROM listen_log
UNION ALL
SELECT 'method' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE method IS NOT NULL AND method <> '') AS BIGINT) AS count,
       CAST(floor(avg(length(method)) FILTER (WHERE method IS NOT NULL AND method <> '')) AS BIGINT) AS mean,
       CAST(max(length(method)) FILTER (WHERE method IS NOT NULL AND method <> '') AS INTEGER) AS max,
       CAST(min(length(method)) FILTER (WHERE method IS NOT NULL AND method <> '') AS INTEGER) AS min
FROM listen_log
UNION ALL
SELECT 'page' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE page IS NOT NULL AND page <> '') AS BIGINT) AS count,
       CAST(floor(avg(length(page)) FILTER (WHERE page IS NOT NULL AND page <> '')) AS BIGINT) AS mean,
       CAST(max(length(page)) FILTER (WHERE page IS NOT NULL AND page <> '') AS INTEGER) AS max,
       CAST(min(length(page)) FILTER (WHERE page IS NOT NULL AND page <> '') AS INTEGER) AS min
FROM listen_log
UNION ALL
SELECT 'registration' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE registration IS NOT NULL AND registration <> 0) AS BIGINT) AS count,
       CAST(floor(avg(length(CAST(registration AS VARCHAR))) FILTER (WHERE registration IS NOT NULL AND registration <> 0)) AS BIGINT) AS mean,
       CAST(max(length(CAST(registration AS VARCHAR))) FILTER (WHERE registration IS NOT NULL AND registration <> 0) AS INTEGER) AS max,
       CAST(min(length(CAST(registration AS VARCHAR))) FILTER (WHERE registration IS NOT NULL AND registration <> 0) AS INTEGER) AS min
FROM listen_log
UNION ALL
SELECT 'sessionId' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE sessionId IS NOT NULL AND sessionId <> 0) AS BIGINT) AS count,
       CAST(floor(avg(length(CAST(sessionId AS VARCHAR))) FILTER (WHERE sessionId IS NOT NULL AND sessionId <> 0)) AS BIGINT) AS mean,
       CAST(max(length(CAST(sessionId AS VARCHAR))) FILTER (WHERE sessionId IS NOT NULL AND sessionId <> 0) AS INTEGER) AS max,
       CAST(min(length(CAST(sessionId AS VARCHAR))) FILTER (WHERE sessionId IS NOT NULL AND sessionId <> 0) AS INTEGER) AS min
FROM listen_log
UNION ALL
SELECT 'song' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE song IS NOT NULL AND song <> '') AS BIGINT) AS count,
       CAST(floor(avg(length(song)) FILTER (WHERE song IS NOT NULL AND song <> '')) AS BIGINT) AS mean,
       CAST(max(length(song)) FILTER (WHERE song IS NOT NULL AND song <> '') AS INTEGER) AS max,
       CAST(min(length(song)) FILTER (WHERE song IS NOT NULL AND song <> '') AS INTEGER) AS min
FROM listen_log
UNION ALL
SELECT 'status' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE status IS NOT NULL AND status <> 0) AS BIGINT) AS count,
       CAST(floor(avg(length(CAST(status AS VARCHAR))) FILTER (WHERE status IS NOT NULL AND status <> 0)) AS BIGINT) AS mean,
       CAST(max(length(CAST(status AS VARCHAR))) FILTER (WHERE status IS NOT NULL AND status <> 0) AS INTEGER) AS max,
       CAST(min(length(CAST(status AS VARCHAR))) FILTER (WHERE status IS NOT NULL AND status <> 0) AS INTEGER) AS min
FROM listen_log
UNION ALL
SELECT 'ts' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE ts IS NOT NULL AND ts <> 0) AS BIGINT) AS count,
       CAST(floor(avg(length(CAST(ts AS VARCHAR))) FILTER (WHERE ts IS NOT NULL AND ts <> 0)) AS BIGINT) AS mean,
       CAST(max(length(CAST(ts AS VARCHAR))) FILTER (WHERE ts IS NOT NULL AND ts <> 0) AS INTEGER) AS max,
       CAST(min(length(CAST(ts AS VARCHAR))) FILTER (WHERE ts IS NOT NULL AND ts <> 0) AS INTEGER) AS min
FROM listen_log
UNION ALL
SELECT 'userAgent' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE userAgent IS NOT NULL AND userAgent <> '') AS BIGINT) AS count,
       CAST(floor(avg(length(userAgent)) FILTER (WHERE userAgent IS NOT NULL AND userAgent <> '')) AS BIGINT) AS mean,
       CAST(max(length(userAgent)) FILTER (WHERE userAgent IS NOT NULL AND userAgent <> '') AS INTEGER) AS max,
       CAST(min(length(userAgent)) FILTER (WHERE userAgent IS NOT NULL AND userAgent <> '') AS INTEGER) AS min
FROM listen_log
UNION ALL
SELECT 'userId' AS prop_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE userId IS NOT NULL AND userId <> '') AS BIGINT) AS count,
       CAST(floor(avg(length(userId)) FILTER (WHERE userId IS NOT NULL AND userId <> '')) AS BIGINT) AS mean,
       CAST(max(length(userId)) FILTER (WHERE userId IS NOT NULL AND userId <> '') AS INTEGER) AS max,
       CAST(min(length(userId)) FILTER (WHERE userId IS NOT NULL AND userId <> '') AS INTEGER) AS min
FROM listen_log
