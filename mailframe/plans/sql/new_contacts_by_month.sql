WITH active AS (
    SELECT DISTINCT from_person_id, person_id, date_trunc('month', sent_utc AT TIME ZONE 'UTC') AS start
    FROM emails JOIN email_recipients USING (email_id)
    WHERE from_person_id <> person_id AND sent_utc IS NOT NULL
), classified AS (
    SELECT a.start, min(b.start) = a.start AS is_new, bool_or(b.start = a.start - INTERVAL 1 MONTH) AS is_kept
    FROM active a JOIN active b USING (from_person_id, person_id)
    GROUP BY from_person_id, person_id, a.start
)
SELECT strftime(start, '%Y-%m') AS month, count(*) AS n_active, count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (is_kept) AS n_kept, count(*) FILTER (NOT is_new AND NOT is_kept) AS n_returned,
       CAST(sum(count(*) FILTER (is_new)) OVER (ORDER BY start) AS BIGINT) AS n_to_date
FROM classified
GROUP BY start
