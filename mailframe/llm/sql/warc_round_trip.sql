WITH hashed AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original_id
    FROM pages
)
SELECT page_id,
       payload_bytes,
       array_to_string(list_transform(range(32), lambda digit:
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 5 * digit + 1, 5))::INT]), '') AS payload_digest,
       CASE WHEN page_id > original_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id > original_id THEN original_id END AS refers_to
FROM hashed
