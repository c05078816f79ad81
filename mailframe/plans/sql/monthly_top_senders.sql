WITH counted AS (
    SELECT date_trunc('month', sent_utc AT TIME ZONE 'UTC') AS start, coalesce(display_name, email) AS sender, count(*) AS n
    FROM emails JOIN persons ON person_id = from_person_id
    WHERE sent_utc IS NOT NULL
    GROUP BY 1, 2
), placed AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY start ORDER BY n DESC, sender) AS INTEGER) AS place,
           n / CAST(sum(n) OVER (PARTITION BY start) AS BIGINT) AS share
    FROM counted
)
SELECT strftime(m.start, '%Y-%m') AS month, m.place, m.sender, m.n, m.share, b.place AS previous_place
FROM placed m LEFT JOIN placed b ON b.sender = m.sender AND b.start = m.start - INTERVAL 1 MONTH
WHERE m.place <= 25
