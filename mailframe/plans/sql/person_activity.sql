WITH events AS (
    SELECT from_person_id AS person_id, 'sent' AS recipient_type, sent_utc FROM emails
    UNION ALL
    SELECT person_id, recipient_type, sent_utc FROM emails JOIN email_recipients USING (email_id)
), contacts AS (
    SELECT from_person_id AS one, person_id AS other FROM emails JOIN email_recipients USING (email_id)
    UNION
    SELECT person_id, from_person_id FROM emails JOIN email_recipients USING (email_id)
)
SELECT p.person_id, email, count(*) FILTER (recipient_type = 'sent') AS n_sent,
       count(*) FILTER (recipient_type = 'to') AS n_to,
       count(*) FILTER (recipient_type = 'cc') AS n_cc,
       count(*) FILTER (recipient_type = 'bcc') AS n_bcc,
       (SELECT count(*) FROM contacts WHERE one = p.person_id AND other <> one) AS n_correspondents,
       min(sent_utc AT TIME ZONE 'UTC') AS first_active,
       max(sent_utc AT TIME ZONE 'UTC') AS last_active
FROM persons p LEFT JOIN events USING (person_id)
GROUP BY p.person_id, email
