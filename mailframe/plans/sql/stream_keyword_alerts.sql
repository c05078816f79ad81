WITH hits AS (
    SELECT term_id, email_id, from_person_id, sent_utc,
           lower(subject) LIKE lower(pattern) AS in_subject,
           lower(body) LIKE lower(pattern) AS in_body
    FROM emails JOIN search_terms ON lower(subject) LIKE lower(pattern) OR lower(body) LIKE lower(pattern)
)
SELECT term_id, email_id, sent_utc AT TIME ZONE 'UTC' AS sent_utc, in_subject, in_body FROM hits
