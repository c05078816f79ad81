WITH fields AS (
    SELECT email_id, 'subject' AS field, regexp_extract_all(subject, '[\p{L}\p{Nd}]+') AS words FROM emails
    UNION ALL
    SELECT email_id, 'body', regexp_extract_all(body, '[\p{L}\p{Nd}]+') FROM emails
), occurrences AS (
    SELECT email_id, field, lower(unnest(words)) AS word, generate_subscripts(words, 1) AS place FROM fields
), starts AS (
    SELECT email_id, field, place FROM occurrences WHERE word = 'the'
    INTERSECT
    SELECT email_id, field, place - 1 FROM occurrences WHERE word = 'contract'
)
SELECT email_id, count(*) FILTER (field = 'subject') AS n_subject, count(*) FILTER (field = 'body') AS n_body
FROM starts
GROUP BY email_id
