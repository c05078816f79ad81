WITH sizes AS (
    SELECT (SELECT count(*) FROM emails) AS emails,
           (SELECT count(*) FROM persons) AS persons,
           (SELECT count(*) FROM domains) AS domains
), coverage AS (
    SELECT count(sent_utc) AS with_date,
           CASE WHEN count(*) > 0 THEN count(year) END AS year_ok,
           CASE WHEN count(*) > 0 THEN count(month) END AS month_ok,
           CASE WHEN count(*) > 0 THEN count(day) END AS day_ok,
           CASE WHEN count(*) > 0 THEN count(hour) END AS hour_ok
    FROM emails
), repeated AS (
    SELECT body_sha256, count(*) AS c
    FROM emails
    GROUP BY body_sha256
    HAVING count(*) > 1
    ORDER BY c DESC, body_sha256
    LIMIT 20
)
SELECT check_name, '' AS item, n FROM sizes UNPIVOT (n FOR check_name IN (emails, persons, domains))
UNION ALL
SELECT check_name, '', n
FROM coverage UNPIVOT INCLUDE NULLS (n FOR check_name IN (with_date, year_ok, month_ok, day_ok, hour_ok))
UNION ALL
SELECT 'named_persons', '', count(nullif(display_name, '')) FROM persons
UNION ALL
SELECT 'duplicate_body', body_sha256, c FROM repeated
