WITH fields AS (
    SELECT email_id, 'subject' AS field, regexp_extract_all(subject, '[\p{L}\p{Nd}]+') AS words FROM emails
    UNION ALL
    SELECT email_id, 'body', regexp_extract_all(body, '[\p{L}\p{Nd}]+') FROM emails
), occurrences AS (
    SELECT email_id, field, lower(unnest(words)) AS word, generate_subscripts(words, 1) AS place FROM fields
)
SELECT word, count(DISTINCT email_id) AS n_emails, count(*) FILTER (field = 'subject') AS n_subject,
       count(*) FILTER (field = 'body') AS n_body, sum(place)::BIGINT AS position_sum, min(email_id) AS first_email_id
FROM occurrences
GROUP BY word
