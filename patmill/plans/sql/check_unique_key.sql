WITH k AS (
    SELECT 'language_codes' AS lookup, lower(rtrim(source_language_code, ' ')) AS folded_key
    FROM (SELECT DISTINCT * FROM language_codes)
    UNION ALL
    SELECT 'kind_code_map', lower(rtrim(country_code, ' ')) || '|' || lower(rtrim(kind_code, ' '))
    FROM (SELECT DISTINCT * FROM kind_code_map)
    UNION ALL
    SELECT 'thesaurus_codes', lower(rtrim(patent_code, ' '))
    FROM (SELECT DISTINCT * FROM thesaurus_codes)
)
SELECT lookup, folded_key, count(*) AS n FROM k GROUP BY ALL HAVING count(*) > 1
