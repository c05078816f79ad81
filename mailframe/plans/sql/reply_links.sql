WITH answers AS (
    SELECT r.email_id, r.from_person_id, r.sent_utc, p.email_id AS parent_email_id,
           p.from_person_id AS parent_person_id, CAST(epoch(r.sent_utc) - epoch(p.sent_utc) AS BIGINT) AS delay_seconds
    FROM emails r
    JOIN emails p ON p.message_id = nullif(regexp_extract(r.in_reply_to, '<[^<>]+>'), '') AND p.email_id <> r.email_id
)
SELECT email_id, regexp_extract(in_reply_to, '<[^<>]+>') AS parent_message_id, parent_email_id, delay_seconds
FROM emails LEFT JOIN answers USING (email_id)
WHERE regexp_matches(in_reply_to, '<[^<>]+>')
