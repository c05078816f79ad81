SELECT from_person_id AS person_id, body_sha256, count(DISTINCT email_id) AS n_emails,
       count(DISTINCT r.person_id) FILTER (r.person_id <> from_person_id) AS reach,
       min(sent_utc AT TIME ZONE 'UTC') AS first_sent,
       max(sent_utc AT TIME ZONE 'UTC') AS last_sent,
       arg_min(subject, email_id) AS subject
FROM emails LEFT JOIN email_recipients r USING (email_id)
WHERE from_person_id IS NOT NULL AND body <> ''
GROUP BY from_person_id, body_sha256
HAVING reach >= 10
