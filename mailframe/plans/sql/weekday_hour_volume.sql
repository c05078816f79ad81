WITH slots AS (
    SELECT CAST(slot // 24 + 1 AS INTEGER) AS weekday, CAST(slot % 24 AS INTEGER) AS hour FROM range(168) AS t(slot)
)
SELECT weekday, s.hour, count(email_id) AS n, count(DISTINCT from_person_id) AS n_senders,
       count(email_id) / (SELECT nullif(count(sent_utc), 0) FROM emails) AS share
FROM slots s
LEFT JOIN emails ON weekday = isodow(sent_utc AT TIME ZONE 'UTC') AND s.hour = hour(sent_utc AT TIME ZONE 'UTC')
GROUP BY weekday, s.hour
