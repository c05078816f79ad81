WITH named AS (
    SELECT person_id, email, lower(display_name) AS name_key, count(email_id) AS n_sent
    FROM persons LEFT JOIN emails ON from_person_id = person_id
    WHERE display_name <> ''
    GROUP BY ALL
)
SELECT person_id, email, name_key, count(*) OVER (PARTITION BY name_key) AS group_size, n_sent,
       first_value(person_id) OVER (PARTITION BY name_key ORDER BY n_sent DESC, person_id) AS main_person_id
FROM named
QUALIFY group_size > 1
