WITH offered AS (
    SELECT email_id, person_id, domain_id, recipient_type, count(*) AS copies FROM staged_recipients GROUP BY ALL
), screened AS (
    SELECT *, CASE
        WHEN email_id IS NULL OR person_id IS NULL THEN 'missing_key'
        WHEN recipient_type IS NULL OR recipient_type NOT IN ('to', 'cc', 'bcc') THEN 'bad_type'
        WHEN email_id NOT IN (SELECT email_id FROM emails) THEN 'unknown_email'
        WHEN person_id NOT IN (SELECT person_id FROM persons) THEN 'unknown_person'
        WHEN domain_id IS NOT NULL AND domain_id NOT IN (SELECT domain_id FROM domains) THEN 'unknown_domain'
        WHEN EXISTS (
            SELECT 1 FROM email_recipients r
            WHERE r.email_id = o.email_id AND r.person_id = o.person_id AND r.recipient_type = o.recipient_type
        ) THEN 'already_stored'
    END AS refusal
    FROM offered o
)
SELECT email_id, person_id, domain_id, recipient_type, copies, coalesce(refusal, CASE
    WHEN row_number() OVER (PARTITION BY email_id, person_id, recipient_type, refusal ORDER BY domain_id NULLS LAST) = 1
    THEN 'inserted' ELSE 'superseded'
END) AS outcome
FROM screened
