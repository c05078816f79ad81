WITH lines AS (
    SELECT email_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT email_id, regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS lines FROM emails)
), parts AS (
    SELECT email_id, line, CASE
        WHEN regexp_matches(line, '^[ \t]*>') THEN 2
        WHEN bool_or(regexp_matches(line, '(?i)^[ \t]*-----Original Message-----')) OVER above THEN 2
        WHEN bool_or(regexp_full_match(line, '-- (\r?\n)?')) OVER above THEN 3
        ELSE 1 END AS part
    FROM lines
    WINDOW above AS (PARTITION BY email_id ORDER BY place)
), hits AS (
    SELECT email_id, min(part) AS part FROM parts WHERE contains(lower(line), 'contract') GROUP BY email_id
)
SELECT from_person_id AS person_id, count(*) FILTER (part = 1) AS n_written, count(*) FILTER (part = 2) AS n_quoted,
       count(*) FILTER (part = 3) AS n_signed, min(sent_utc AT TIME ZONE 'UTC') FILTER (part = 1) AS first_written
FROM emails JOIN hits USING (email_id)
WHERE from_person_id IS NOT NULL
GROUP BY from_person_id
