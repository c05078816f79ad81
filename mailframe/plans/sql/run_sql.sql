SELECT domain, recipient_type, count(DISTINCT email_id) AS n_emails, count(DISTINCT r.person_id) AS n_recipients,
       count(DISTINCT p.email) AS n_senders
FROM emails
JOIN email_recipients r USING (email_id)
JOIN domains USING (domain_id)
LEFT JOIN persons p ON p.person_id = from_person_id
WHERE lower(subject) LIKE '%invoice%' AND (sent_utc AT TIME ZONE 'UTC') >= TIMESTAMP '2023-01-01'
GROUP BY domain, recipient_type
