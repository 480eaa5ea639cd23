WITH stats AS (
    SELECT 'journal_keys' AS lookup, (SELECT count(*) FROM journal_keys) AS rows_read,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM journal_keys)) AS rows_kept,
           (SELECT count(*) FROM (SELECT country_code || '|' || kind_code FROM (SELECT DISTINCT * FROM journal_keys)
                                  GROUP BY 1 HAVING count(*) > 1)) AS conflicting_keys
    UNION ALL
    SELECT 'journal_catalog', (SELECT count(*) FROM journal_catalog),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM journal_catalog)),
           (SELECT count(*) FROM (SELECT journal_id FROM (SELECT DISTINCT * FROM journal_catalog)
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL
    SELECT 'language_codes', (SELECT count(*) FROM language_codes),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM language_codes)),
           (SELECT count(*) FROM (SELECT lower(rtrim(source_language_code, ' '))
                                  FROM (SELECT DISTINCT * FROM language_codes) GROUP BY 1 HAVING count(*) > 1))
    UNION ALL
    SELECT 'kind_code_map', (SELECT count(*) FROM kind_code_map),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM kind_code_map)),
           (SELECT count(*) FROM (SELECT lower(rtrim(country_code, ' ')) || '|' || lower(rtrim(kind_code, ' '))
                                  FROM (SELECT DISTINCT * FROM kind_code_map) GROUP BY 1 HAVING count(*) > 1))
    UNION ALL
    SELECT 'thesaurus_codes', (SELECT count(*) FROM thesaurus_codes),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM thesaurus_codes)),
           (SELECT count(*) FROM (SELECT lower(rtrim(patent_code, ' '))
                                  FROM (SELECT DISTINCT * FROM thesaurus_codes) GROUP BY 1 HAVING count(*) > 1))
)
SELECT lookup, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_kept AS BIGINT) AS rows_kept,
       CAST(conflicting_keys AS BIGINT) AS conflicting_keys, conflicting_keys = 0 AS ok
FROM stats
