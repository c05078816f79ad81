WITH lists AS (
    SELECT email_id,
           string_agg(email, ',' ORDER BY person_id) FILTER (recipient_type = 'to') AS to_emails,
           string_agg(email, ',' ORDER BY person_id) FILTER (recipient_type = 'cc') AS cc_emails
    FROM email_recipients JOIN persons USING (person_id)
    WHERE recipient_type IN ('to', 'cc')
    GROUP BY email_id
)
SELECT email_id, strftime(sent_utc AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS sent_utc, year, month, day, hour,
       subject, email AS from_email, display_name AS from_name, to_emails, cc_emails
FROM emails
LEFT JOIN persons ON person_id = from_person_id
LEFT JOIN lists USING (email_id)
