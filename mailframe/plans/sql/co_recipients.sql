WITH received AS (
    SELECT email_id, person_id, count(*) OVER (PARTITION BY person_id) AS n_emails
    FROM email_recipients
    GROUP BY email_id, person_id
)
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS n_shared,
       count(*) / (a.n_emails + b.n_emails - count(*)) AS jaccard
FROM received a JOIN received b ON a.email_id = b.email_id AND a.person_id < b.person_id
GROUP BY a.person_id, b.person_id, a.n_emails, b.n_emails
HAVING count(*) >= 3
