WITH {{validated}}
SELECT country_code, kind_code, journal_id, count(*) AS records
FROM v WHERE reason IS NULL AND used_default GROUP BY ALL
