SELECT ord, file, coalesce(message <> '', false) AS accepted,
       CASE WHEN message IS NULL THEN 'null_message' WHEN message = '' THEN 'empty_message' END AS reason
FROM raw_messages
