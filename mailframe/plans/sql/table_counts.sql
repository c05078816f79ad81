SELECT (SELECT count(*) FROM emails) AS emails,
       (SELECT count(*) FROM persons) AS persons,
       (SELECT count(*) FROM domains) AS domains
