WITH {{validated}}
SELECT count(*) AS processed, count(*) FILTER (WHERE reason IS NULL) AS migrated,
       count(*) - count(*) FILTER (WHERE reason IS NULL) AS failed
FROM v
