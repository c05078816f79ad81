WITH addressed AS (
    SELECT DISTINCT seq, message_id,
           nullif(lower(regexp_replace(address, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')), '') AS email
    FROM address_mentions
), entries AS (
    SELECT *, nullif(regexp_extract(email, '(?s)@[\s\x0b\x1c-\x1f\x85\p{Z}]*(.*)', 1), '') AS domain FROM addressed
)
SELECT row_number() OVER (ORDER BY min(seq)) AS domain_id, domain
FROM entries
WHERE domain IS NOT NULL
GROUP BY domain
