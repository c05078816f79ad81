WITH links AS (
    SELECT DISTINCT least(from_person_id, person_id) AS low, greatest(from_person_id, person_id) AS high
    FROM emails JOIN email_recipients USING (email_id)
    WHERE from_person_id <> person_id
), degrees AS (
    SELECT person_id, count(*) AS degree FROM (SELECT unnest([low, high]) AS person_id FROM links) GROUP BY person_id
), corners AS (
    SELECT unnest([a.low, a.high, b.high]) AS corner
    FROM links a JOIN links b ON b.low = a.high JOIN links c ON c.low = a.low AND c.high = b.high
)
SELECT person_id, degree, count(corner) AS triangles,
       CASE WHEN degree > 1 THEN 2 * count(corner) / (degree * (degree - 1)) ELSE 0 END AS clustering
FROM degrees LEFT JOIN corners ON corner = person_id
GROUP BY person_id, degree
