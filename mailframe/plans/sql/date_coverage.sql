SELECT count(sent_utc) AS with_date,
       CASE WHEN count(*) > 0 THEN count(year) END AS year_ok,
       CASE WHEN count(*) > 0 THEN count(month) END AS month_ok,
       CASE WHEN count(*) > 0 THEN count(day) END AS day_ok,
       CASE WHEN count(*) > 0 THEN count(hour) END AS hour_ok
FROM emails
