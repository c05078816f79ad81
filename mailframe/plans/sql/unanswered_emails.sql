WITH answers AS (
    SELECT r.email_id, r.from_person_id, r.sent_utc, p.email_id AS parent_email_id,
           p.from_person_id AS parent_person_id, CAST(epoch(r.sent_utc) - epoch(p.sent_utc) AS BIGINT) AS delay_seconds
    FROM emails r
    JOIN emails p ON p.message_id = nullif(regexp_extract(r.in_reply_to, '<[^<>]+>'), '') AND p.email_id <> r.email_id
)
SELECT e.email_id, e.from_person_id, e.sent_utc AT TIME ZONE 'UTC' AS sent_utc,
       count(DISTINCT r.person_id) AS n_addressees, min(a.sent_utc AT TIME ZONE 'UTC') AS late_answer_at
FROM emails e
JOIN email_recipients r ON r.email_id = e.email_id AND r.recipient_type = 'to' AND r.person_id <> e.from_person_id
LEFT JOIN answers a ON a.parent_email_id = e.email_id AND a.from_person_id = r.person_id AND a.delay_seconds >= 0
WHERE e.sent_utc IS NOT NULL
GROUP BY e.email_id, e.from_person_id, e.sent_utc
HAVING count(*) FILTER (a.delay_seconds <= 604800) = 0
