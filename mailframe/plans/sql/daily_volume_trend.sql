WITH sent AS (
    SELECT CAST(sent_utc AT TIME ZONE 'UTC' AS DATE) AS day, from_person_id FROM emails WHERE sent_utc IS NOT NULL
), calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM sent
), weeks AS (
    SELECT day + CAST(age AS INTEGER) AS day, count(*) FILTER (age = 0) AS n, count(*) AS n_7d,
           count(DISTINCT from_person_id) AS senders_7d
    FROM (SELECT *, unnest(range(7)) AS age FROM sent)
    GROUP BY 1
)
SELECT day, coalesce(n, 0) AS n, coalesce(n_7d, 0) / 7 AS mean_7d, coalesce(senders_7d, 0) AS senders_7d,
       CAST(sum(weeks.n) OVER (ORDER BY day) AS BIGINT) AS n_to_date
FROM calendar LEFT JOIN weeks USING (day)
