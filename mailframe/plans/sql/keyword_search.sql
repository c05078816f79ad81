SELECT email_id, strftime(sent_utc AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS sent_utc, subject,
       substr(body, greatest(1, instr(lower(body), 'contract') - 40), 160) AS context
FROM emails
WHERE (contains(lower(subject), 'contract') OR contains(lower(body), 'contract'))
ORDER BY emails.sent_utc NULLS FIRST, email_id
LIMIT 50
