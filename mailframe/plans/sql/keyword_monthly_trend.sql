WITH counted AS (
    SELECT term_id, strftime(sent_utc AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n_emails,
           count(*) FILTER (lower(subject) LIKE lower(pattern) OR lower(body) LIKE lower(pattern)) AS n_hits
    FROM search_terms JOIN emails ON sent_utc IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, n_hits / n_emails AS share, CAST(sum(n_hits) OVER (PARTITION BY term_id ORDER BY month) AS BIGINT) AS hits_to_date
FROM counted
