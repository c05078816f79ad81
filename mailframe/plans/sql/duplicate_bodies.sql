SELECT body_sha256, count(*) AS c
FROM emails
GROUP BY body_sha256
HAVING count(*) > 1
ORDER BY c DESC, body_sha256
LIMIT 20
