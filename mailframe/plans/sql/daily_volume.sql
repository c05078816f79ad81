SELECT CAST(sent_utc AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n
FROM emails
WHERE sent_utc IS NOT NULL
GROUP BY 1
ORDER BY 1
