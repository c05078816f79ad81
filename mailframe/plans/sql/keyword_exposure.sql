WITH hits AS (
    SELECT email_id, from_person_id, sent_utc AT TIME ZONE 'UTC' AS sent
    FROM emails
    WHERE (contains(lower(subject), 'contract') OR contains(lower(body), 'contract'))
), involved AS (
    SELECT email_id, sent, from_person_id AS person_id, true AS is_sender FROM hits
    UNION
    SELECT email_id, sent, person_id, false FROM hits JOIN email_recipients USING (email_id)
)
SELECT person_id, email, count(*) FILTER (is_sender) AS n_sent, count(*) FILTER (NOT is_sender) AS n_received,
       first(email_id ORDER BY sent, email_id) FILTER (sent IS NOT NULL) AS first_email_id, min(sent) AS first_seen
FROM involved JOIN persons USING (person_id)
GROUP BY person_id, email
