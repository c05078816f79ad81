WITH hits AS (
    SELECT term_id, email_id, from_person_id, sent_utc,
           lower(subject) LIKE lower(pattern) AS in_subject,
           lower(body) LIKE lower(pattern) AS in_body
    FROM emails JOIN search_terms ON lower(subject) LIKE lower(pattern) OR lower(body) LIKE lower(pattern)
)
SELECT term_id, pattern, count(email_id) AS n_emails, count(*) FILTER (in_subject) AS n_subject,
       count(*) FILTER (in_body) AS n_body, count(DISTINCT from_person_id) AS n_senders,
       min(sent_utc AT TIME ZONE 'UTC') AS first_sent,
       max(sent_utc AT TIME ZONE 'UTC') AS last_sent
FROM search_terms LEFT JOIN hits USING (term_id)
GROUP BY term_id, pattern
