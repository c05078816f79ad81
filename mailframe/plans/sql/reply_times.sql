WITH answers AS (
    SELECT r.email_id, r.from_person_id, r.sent_utc, p.email_id AS parent_email_id,
           p.from_person_id AS parent_person_id, CAST(epoch(r.sent_utc) - epoch(p.sent_utc) AS BIGINT) AS delay_seconds
    FROM emails r
    JOIN emails p ON p.message_id = nullif(regexp_extract(r.in_reply_to, '<[^<>]+>'), '') AND p.email_id <> r.email_id
)
SELECT from_person_id AS person_id, count(*) AS n_replies,
       list(delay_seconds ORDER BY delay_seconds)[CAST(ceil(count(*) / 2) AS BIGINT)] AS median_seconds,
       list(delay_seconds ORDER BY delay_seconds)[CAST(ceil(9 * count(*) / 10) AS BIGINT)] AS p90_seconds,
       count(*) FILTER (delay_seconds <= 3600) AS n_within_hour
FROM answers
WHERE from_person_id <> parent_person_id AND delay_seconds >= 0
GROUP BY from_person_id
