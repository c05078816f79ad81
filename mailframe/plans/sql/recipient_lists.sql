SELECT email_id,
       string_agg(email, ',' ORDER BY person_id) FILTER (recipient_type = 'to') AS to_emails,
       string_agg(email, ',' ORDER BY person_id) FILTER (recipient_type = 'cc') AS cc_emails
FROM email_recipients JOIN persons USING (person_id)
WHERE recipient_type IN ('to', 'cc')
GROUP BY email_id
