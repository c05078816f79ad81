WITH expired AS (
    SELECT email_id FROM emails
    WHERE sent_utc < TIMESTAMPTZ '2022-07-01 00:00:00+00' AND subject NOT ILIKE '%contract%' AND body NOT ILIKE '%contract%'
), named AS (
    SELECT *, email_id IN (FROM expired) AS gone
    FROM (SELECT email_id, from_person_id AS person_id, from_domain_id AS domain_id, 0 AS n FROM emails
          UNION ALL SELECT email_id, person_id, domain_id, 1 FROM email_recipients)
)
SELECT 'emails' AS table_name, email_id AS removed_id, sum(n)::BIGINT AS n_recipient_rows FROM named WHERE gone GROUP BY 2
UNION ALL SELECT 'persons', person_id, sum(n)::BIGINT FROM named JOIN persons USING (person_id) GROUP BY 2 HAVING bool_and(gone)
UNION ALL SELECT 'domains', domain_id, sum(n)::BIGINT FROM named JOIN domains USING (domain_id) GROUP BY 2 HAVING bool_and(gone)
