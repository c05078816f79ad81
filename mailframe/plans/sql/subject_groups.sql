SELECT regexp_replace(trim(regexp_replace(lower(subject), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g')), '^((re|fw|fwd): ?)+', '') AS topic,
       count(*) AS n_emails, count(DISTINCT from_person_id) AS n_senders,
       min(sent_utc AT TIME ZONE 'UTC') AS first_sent,
       max(sent_utc AT TIME ZONE 'UTC') AS last_sent,
       first(email_id ORDER BY sent_utc NULLS LAST, email_id) AS first_email_id
FROM emails
GROUP BY topic
HAVING topic <> '' AND count(*) > 1
