SELECT coalesce(f.domain, '(none)') AS from_domain, coalesce(t.domain, '(none)') AS to_domain,
       count(DISTINCT email_id) AS n_emails, count(DISTINCT (email_id, person_id)) AS n_deliveries,
       count(DISTINCT from_person_id) AS n_senders, count(DISTINCT person_id) AS n_recipients
FROM emails
JOIN email_recipients r USING (email_id)
LEFT JOIN domains f ON f.domain_id = from_domain_id
LEFT JOIN domains t ON t.domain_id = r.domain_id
GROUP BY 1, 2
