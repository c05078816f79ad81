WITH texts AS (
    SELECT email_id, subject, regexp_extract_all(subject || ' ' || body, '\p{L}+') AS words FROM emails
), frequencies AS (
    SELECT email_id, subject, size, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df
    FROM (SELECT email_id, subject, len(words) AS size, lower(unnest(words)) AS word FROM texts)
    WHERE word IN ('contract', 'breach', 'settlement')
    GROUP BY email_id, subject, size, word
)
SELECT email_id, subject, sum(
    ln(1 + ((SELECT count(*) FROM emails) - df + 0.5) / (df + 0.5)) * tf * 2.2
    / (tf + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(words)) FROM texts)))
    ORDER BY word
) AS score
FROM frequencies
GROUP BY email_id, subject
ORDER BY score DESC, email_id
LIMIT 50
