WITH {{validated}}
SELECT coalesce(reason, 'ACCEPTED') AS reason, count(*) AS records FROM v GROUP BY 1
