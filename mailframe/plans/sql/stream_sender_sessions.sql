WITH instants AS (
    SELECT from_person_id AS person_id, sent_utc AT TIME ZONE 'UTC' AS sent, count(*) AS n
    FROM emails
    WHERE from_person_id IS NOT NULL AND sent_utc IS NOT NULL
    GROUP BY 1, 2
), marked AS (
    SELECT *, epoch(sent) - epoch(lag(sent) OVER (PARTITION BY person_id ORDER BY sent)) > 1800 AS opens FROM instants
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY person_id ORDER BY sent) AS session FROM marked
)
SELECT person_id, min(sent) AS session_start, max(sent) AS session_end, CAST(sum(n) AS BIGINT) AS n_emails
FROM numbered
GROUP BY person_id, session
