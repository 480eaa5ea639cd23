WITH {{validated}}
SELECT file_idx, min(file_name) AS file_name, CAST(min(exported_at) AS TIMESTAMP) AS exported_at,
       count(*) AS processed, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) - count(*) FILTER (WHERE reason IS NULL) AS rejected
FROM v GROUP BY file_idx
