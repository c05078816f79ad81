WITH home AS (
    SELECT from_domain_id FROM emails WHERE from_domain_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), counted AS (
    SELECT email_id, from_domain_id,
           count(DISTINCT person_id) FILTER (domain_id = (FROM home)) AS n_inside,
           count(DISTINCT person_id) FILTER ((domain_id = (FROM home)) IS NOT TRUE) AS n_outside
    FROM emails LEFT JOIN email_recipients USING (email_id)
    GROUP BY email_id, from_domain_id
)
SELECT email_id, n_inside, n_outside,
       (from_domain_id = (FROM home) AND n_inside > 0 AND n_outside = 0) IS TRUE AS is_internal
FROM counted
