WITH cited AS (
    SELECT email_id, sent_utc, unnest(regexp_extract_all(in_reply_to, '<[^<>]+>')) AS message_id FROM emails
    UNION
    SELECT email_id, sent_utc, unnest(regexp_extract_all(msg_references, '<[^<>]+>')) FROM emails
)
SELECT message_id, count(*) AS n_citing, min(email_id) AS first_email_id,
       min(sent_utc AT TIME ZONE 'UTC') AS first_cited_at
FROM cited
WHERE message_id NOT IN (SELECT message_id FROM emails)
GROUP BY message_id
