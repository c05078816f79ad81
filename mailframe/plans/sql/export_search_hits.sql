WITH lists AS (
    SELECT email_id,
           string_agg(email, ',' ORDER BY person_id) FILTER (recipient_type = 'to') AS to_emails,
           string_agg(email, ',' ORDER BY person_id) FILTER (recipient_type = 'cc') AS cc_emails
    FROM email_recipients JOIN persons USING (person_id)
    WHERE recipient_type IN ('to', 'cc')
    GROUP BY email_id
)
SELECT email_id, coalesce(strftime(sent_utc AT TIME ZONE 'UTC', '%Y-%m'), 'undated') AS month,
       coalesce(strftime(sent_utc AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'), '') AS sent_utc,
       coalesce(email, '') AS from_email, coalesce(to_emails, '') AS to_emails, coalesce(cc_emails, '') AS cc_emails,
       subject, body
FROM emails
LEFT JOIN persons ON person_id = from_person_id
LEFT JOIN lists USING (email_id)
WHERE (contains(lower(subject), 'contract') OR contains(lower(body), 'contract'))
