WITH recipients AS (SELECT * FROM email_recipients UNION ALL SELECT * FROM staged_recipients)
SELECT 'primary_key' AS kind, 'persons' AS target, count(person_id) - count(DISTINCT person_id) AS violations FROM persons
UNION ALL
SELECT 'primary_key', 'domains', count(domain_id) - count(DISTINCT domain_id) FROM domains
UNION ALL
SELECT 'primary_key', 'emails', count(email_id) - count(DISTINCT email_id) FROM emails
UNION ALL
SELECT 'primary_key', 'email_recipients', count(*) - count(DISTINCT (email_id, person_id, recipient_type))
FROM recipients WHERE email_id IS NOT NULL AND person_id IS NOT NULL AND recipient_type IS NOT NULL
UNION ALL
SELECT 'unique', 'persons.email', count(email) - count(DISTINCT email) FROM persons
UNION ALL
SELECT 'unique', 'domains.domain', count(domain) - count(DISTINCT domain) FROM domains
UNION ALL
SELECT 'unique', 'emails.message_id', count(message_id) - count(DISTINCT message_id) FROM emails
UNION ALL
SELECT 'not_null', 'persons.email', count(*) - count(email) FROM persons
UNION ALL
SELECT 'not_null', 'domains.domain', count(*) - count(domain) FROM domains
UNION ALL
SELECT 'not_null', 'email_recipients.email_id', count(*) - count(email_id) FROM recipients
UNION ALL
SELECT 'not_null', 'email_recipients.person_id', count(*) - count(person_id) FROM recipients
UNION ALL
SELECT 'foreign_key', 'emails.from_person_id', count(from_person_id)
FROM emails WHERE from_person_id NOT IN (SELECT person_id FROM persons)
UNION ALL
SELECT 'foreign_key', 'emails.from_domain_id', count(from_domain_id)
FROM emails WHERE from_domain_id NOT IN (SELECT domain_id FROM domains)
UNION ALL
SELECT 'foreign_key', 'email_recipients.email_id', count(email_id)
FROM recipients WHERE email_id NOT IN (SELECT email_id FROM emails)
UNION ALL
SELECT 'foreign_key', 'email_recipients.person_id', count(person_id)
FROM recipients WHERE person_id NOT IN (SELECT person_id FROM persons)
UNION ALL
SELECT 'foreign_key', 'email_recipients.domain_id', count(domain_id)
FROM recipients WHERE domain_id NOT IN (SELECT domain_id FROM domains)
UNION ALL
SELECT 'check', 'email_recipients.recipient_type', count(*)
FROM recipients WHERE recipient_type NOT IN ('to', 'cc', 'bcc')
