WITH busiest AS (
    SELECT coalesce(display_name, email) AS sender, count(*) AS n
    FROM emails JOIN persons ON person_id = from_person_id
    GROUP BY sender
    ORDER BY n DESC, sender
    LIMIT 25
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, sender) AS INTEGER) AS place, sender, n FROM busiest
