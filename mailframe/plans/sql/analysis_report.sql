WITH daily AS (
    SELECT CAST(sent_utc AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n
    FROM emails
    WHERE sent_utc IS NOT NULL
    GROUP BY 1
    ORDER BY 1
), senders AS (
    SELECT coalesce(display_name, email) AS sender, count(*) AS n
    FROM emails JOIN persons ON person_id = from_person_id
    GROUP BY sender
    ORDER BY n DESC, sender
    LIMIT 25
), hits AS (
    SELECT email_id, strftime(sent_utc AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS sent_utc, subject,
           substr(body, greatest(1, instr(lower(body), 'contract') - 40), 160) AS context
    FROM emails
    WHERE (contains(lower(subject), 'contract') OR contains(lower(body), 'contract'))
    ORDER BY emails.sent_utc NULLS FIRST, email_id
    LIMIT 50
)
SELECT 'daily' AS section, CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS pos, CAST(day AS VARCHAR) AS label, n,
       CAST(NULL AS BIGINT) AS email_id, CAST(NULL AS VARCHAR) AS context
FROM daily
UNION ALL
SELECT 'senders', CAST(row_number() OVER (ORDER BY n DESC, sender) AS INTEGER), sender, n, NULL, NULL FROM senders
UNION ALL
SELECT 'hits', CAST(row_number() OVER (ORDER BY sent_utc NULLS FIRST, email_id) AS INTEGER), subject, NULL, email_id, context
FROM hits
