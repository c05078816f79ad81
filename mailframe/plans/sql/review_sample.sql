WITH hits AS (
    SELECT email_id, message_id, coalesce(strftime(sent_utc AT TIME ZONE 'UTC', '%Y-%m'), 'undated') AS month
    FROM emails
    WHERE (contains(lower(subject), 'contract') OR contains(lower(body), 'contract'))
)
SELECT email_id, month, count(*) OVER (PARTITION BY month) AS stratum_size, stratum_size / least(stratum_size, 20) AS weight
FROM hits
QUALIFY row_number() OVER (PARTITION BY month ORDER BY sha256(message_id)) <= 20
