WITH days AS (
    SELECT from_person_id AS person_id, CAST(sent_utc AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n
    FROM emails
    WHERE from_person_id IS NOT NULL AND sent_utc IS NOT NULL
    GROUP BY 1, 2
)
SELECT d.person_id, d.day, d.n, CAST(coalesce(sum(e.n), 0) AS BIGINT) / 28 AS baseline
FROM days d LEFT JOIN days e ON e.person_id = d.person_id AND e.day BETWEEN d.day - 28 AND d.day - 1
GROUP BY d.person_id, d.day, d.n
HAVING d.n >= 5 AND d.n * 28 > 3 * coalesce(sum(e.n), 0)
