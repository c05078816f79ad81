WITH edges AS (
    SELECT from_person_id, person_id AS to_person_id, count(DISTINCT email_id) AS n_emails,
           count(*) FILTER (recipient_type = 'to') AS n_to,
           count(*) FILTER (recipient_type = 'cc') AS n_cc,
           count(*) FILTER (recipient_type = 'bcc') AS n_bcc,
           min(sent_utc AT TIME ZONE 'UTC') AS first_sent,
           max(sent_utc AT TIME ZONE 'UTC') AS last_sent
    FROM emails JOIN email_recipients USING (email_id)
    WHERE from_person_id <> person_id
    GROUP BY 1, 2
)
SELECT e.*, coalesce(b.n_emails, 0) AS n_back
FROM edges e LEFT JOIN edges b ON b.from_person_id = e.to_person_id AND b.to_person_id = e.from_person_id
