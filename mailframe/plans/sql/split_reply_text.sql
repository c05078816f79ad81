WITH lines AS (
    SELECT email_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT email_id, regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS lines FROM emails)
), quoting AS (
    SELECT *, regexp_matches(line, '^[ \t]*>')
        OR bool_or(regexp_matches(line, '(?i)^[ \t]*-----Original Message-----')) OVER above AS quoted
    FROM lines
    WINDOW above AS (PARTITION BY email_id ORDER BY place)
), signing AS (
    SELECT *, NOT quoted AND bool_or(NOT quoted AND regexp_full_match(line, '-- (\r?\n)?')) OVER above AS signed
    FROM quoting
    WINDOW above AS (PARTITION BY email_id ORDER BY place)
)
SELECT email_id,
       coalesce(string_agg(line, '' ORDER BY place) FILTER (NOT quoted AND NOT signed), '') AS own_text,
       coalesce(string_agg(line, '' ORDER BY place) FILTER (quoted), '') AS quoted_text,
       coalesce(string_agg(line, '' ORDER BY place) FILTER (signed), '') AS signature
FROM emails LEFT JOIN signing USING (email_id)
GROUP BY email_id
